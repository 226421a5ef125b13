-- Tilt features per label line, plus active days and months and observed 28-day totals.
, exits AS (
    SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL
),
trig AS (
    SELECT actor_account_id, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die'
                WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN 'broke_item'
                WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN 'lost_duel_pc'
                WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN 'lost_duel_team' END AS kind
    FROM evd WHERE ts IS NOT NULL AND actor_account_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT t.actor_account_id, t.kind, e.seq
    FROM trig t JOIN exits e
      ON e.actor_account_id = t.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
    WHERE t.kind IS NOT NULL
),
tilt AS (
    SELECT actor_account_id,
           COUNT(*) FILTER (WHERE kind = 'die') AS count_die_tilt,
           COUNT(*) FILTER (WHERE kind = 'broke_item') AS count_broke_item_tilt,
           COUNT(*) FILTER (WHERE kind = 'lost_duel_pc') AS lost_duel_pc_tilt,
           COUNT(*) FILTER (WHERE kind = 'lost_duel_team') AS lost_duel_team_tilt
    FROM pairs GROUP BY actor_account_id
),
act AS (
    SELECT actor_account_id,
           ROUND((floor(epoch(max(ts))) - floor(epoch(min(ts)))) / 60.0, 6) AS minutes_played,
           COUNT(seq) AS activity_count,
           COUNT(DISTINCT event_date) AS frequency_days,
           COUNT(DISTINCT date_trunc('month', event_date)) AS frequency_months
    FROM evd WHERE actor_account_id IS NOT NULL GROUP BY actor_account_id
),
daily AS (
    SELECT actor_account_id, event_date AS date,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'Die' THEN seq END) AS die_count,
           COUNT(DISTINCT CASE WHEN LogName_EN = 'LeaveWorld' THEN seq END) AS leave_world_count
    FROM evd WHERE event_date IS NOT NULL AND actor_account_id IS NOT NULL
    GROUP BY 1, 2
),
anchors AS (SELECT actor_account_id, max(date) AS anchor FROM daily GROUP BY 1),
totals AS (
    SELECT d.actor_account_id, SUM(d.die_count) AS series_die, SUM(d.leave_world_count) AS series_leave
    FROM daily d JOIN anchors a USING (actor_account_id)
    WHERE d.date >= a.anchor - 28 AND d.date <= a.anchor - 1
    GROUP BY 1
)
SELECT a.actor_account_id,
       COALESCE(t.count_die_tilt, 0) AS count_die_tilt,
       COALESCE(t.count_broke_item_tilt, 0) AS count_broke_item_tilt,
       COALESCE(t.lost_duel_pc_tilt, 0) AS lost_duel_pc_tilt,
       COALESCE(t.lost_duel_team_tilt, 0) AS lost_duel_team_tilt,
       CAST(a.minutes_played AS DOUBLE) AS minutes_played, a.activity_count,
       a.frequency_days, a.frequency_months,
       CAST(COALESCE(s.series_die, 0) AS BIGINT) AS series_die, CAST(COALESCE(s.series_leave, 0) AS BIGINT) AS series_leave,
       l.churn_yn, l.survival_time
FROM act a
LEFT JOIN tilt t ON t.actor_account_id = a.actor_account_id
LEFT JOIN totals s ON s.actor_account_id = a.actor_account_id
JOIN churn_labels l ON l.actor_account_id = a.actor_account_id
