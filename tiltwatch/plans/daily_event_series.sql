-- 28 days before each group's last day; gaps copy the previous observed day, else the next.
, daily AS (
    SELECT actor_account_id, event_date AS date,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'Die' THEN seq END) AS die_count,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'LeaveWorld' THEN seq END) AS leave_world_count,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN seq END) AS break_item_count,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN seq END) AS lost_duel_pc_count,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN seq END) AS lost_duel_team_count
    FROM evd WHERE event_date IS NOT NULL
    GROUP BY actor_account_id, event_date
),
anchors AS (
    SELECT actor_account_id, max(date) AS anchor FROM daily GROUP BY actor_account_id
),
spine AS (
    SELECT a.actor_account_id, CAST(a.anchor - CAST(o.off AS INTEGER) AS DATE) AS date, CAST(29 - o.off AS INTEGER) AS rn
    FROM anchors a, (SELECT unnest(range(1, 29)) AS off) o
),
aligned AS (
    SELECT s.actor_account_id, s.date, s.rn, d.date IS NULL AS null_row,
           d.die_count, d.leave_world_count, d.break_item_count, d.lost_duel_pc_count, d.lost_duel_team_count
    FROM spine s LEFT JOIN daily d ON d.actor_account_id = s.actor_account_id AND d.date = s.date
)
SELECT actor_account_id, date, rn, null_row,
       COALESCE(last_value(die_count IGNORE NULLS) OVER fwd, first_value(die_count IGNORE NULLS) OVER bwd) AS die_count,
       COALESCE(last_value(leave_world_count IGNORE NULLS) OVER fwd, first_value(leave_world_count IGNORE NULLS) OVER bwd) AS leave_world_count,
       COALESCE(last_value(break_item_count IGNORE NULLS) OVER fwd, first_value(break_item_count IGNORE NULLS) OVER bwd) AS break_item_count,
       COALESCE(last_value(lost_duel_pc_count IGNORE NULLS) OVER fwd, first_value(lost_duel_pc_count IGNORE NULLS) OVER bwd) AS lost_duel_pc_count,
       COALESCE(last_value(lost_duel_team_count IGNORE NULLS) OVER fwd, first_value(lost_duel_team_count IGNORE NULLS) OVER bwd) AS lost_duel_team_count
FROM aligned
WINDOW fwd AS (PARTITION BY actor_account_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bwd AS (PARTITION BY actor_account_id ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
