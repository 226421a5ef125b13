-- Sessions by a 30-minute silence with the exits that closely follow a setback (interval join).
, r AS (SELECT * FROM evd WHERE actor_account_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) AS before FROM r),
s AS (
    SELECT *, SUM(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY actor_account_id ORDER BY ts) AS sid
    FROM g
),
spans AS (SELECT actor_account_id, sid, min(ts) AS session_start, max(ts) AS session_end FROM s GROUP BY 1, 2),
t AS (
    SELECT e.actor_account_id, e.seq, e.ts, CASE WHEN t.LogName_EN = 'Die' THEN 'die' ELSE t.LogName_EN END AS kind
    FROM r e JOIN r t ON t.actor_account_id = e.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
    WHERE e.LogName_EN = 'LeaveWorld' AND e.seq IS NOT NULL
      AND (t.LogName_EN = 'Die' OR (t.Code = 2 AND t.LogName_EN IN ('ResultOfTransform', 'DuelEnd(PC)', 'DuelEnd(Team)')))
)
SELECT p.actor_account_id, session_start, session_end, (epoch_us(session_end) - epoch_us(session_start)) / 6e7 AS length_minutes,
       COUNT(DISTINCT CASE WHEN kind = 'die' THEN seq END) AS count_die_tilt,
       COUNT(DISTINCT CASE WHEN kind = 'ResultOfTransform' THEN seq END) AS count_broke_item_tilt,
       COUNT(DISTINCT CASE WHEN kind = 'DuelEnd(PC)' THEN seq END) AS lost_duel_pc_tilt,
       COUNT(DISTINCT CASE WHEN kind = 'DuelEnd(Team)' THEN seq END) AS lost_duel_team_tilt,
       coalesce(bool_or(t.ts = session_end), false) AS ended_with_tilt
FROM spans p LEFT JOIN t ON t.actor_account_id = p.actor_account_id AND t.ts BETWEEN session_start AND session_end
GROUP BY p.actor_account_id, session_start, session_end
