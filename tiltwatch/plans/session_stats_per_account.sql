-- Sessions per account with total, mean and longest minutes.
, r AS (
    SELECT actor_account_id, ts,
           CASE WHEN lag(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM evd WHERE actor_account_id IS NOT NULL AND ts IS NOT NULL
),
s AS (SELECT *, SUM(st) OVER (PARTITION BY actor_account_id ORDER BY ts, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM r),
x AS (
    SELECT actor_account_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60e6 AS minutes FROM s GROUP BY actor_account_id, sid
)
SELECT actor_account_id, COUNT(*) AS sessions, SUM(minutes) AS total_minutes, SUM(minutes) / COUNT(*) AS mean_minutes,
       max(minutes) AS longest_minutes
FROM x GROUP BY actor_account_id
