-- Sessions by a 30-minute silence, with distinct events and exits.
, r AS (
    SELECT actor_account_id, seq, ts, LogName_EN = 'LeaveWorld' AS is_exit,
           CASE WHEN lag(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM evd WHERE actor_account_id IS NOT NULL AND ts IS NOT NULL
),
s AS (SELECT *, SUM(st) OVER (PARTITION BY actor_account_id ORDER BY ts, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT actor_account_id, min(ts) AS session_start, max(ts) AS session_end,
       COUNT(DISTINCT seq) AS events, COUNT(DISTINCT CASE WHEN is_exit THEN seq END) AS exits
FROM s GROUP BY actor_account_id, sid
