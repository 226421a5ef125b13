-- First and last parsed time, last day, whole-second span in minutes and rows with a seq.
SELECT actor_account_id, min(ts) AS first_seen, max(ts) AS last_seen, CAST(max(ts) AS DATE) AS last_active_date,
       CAST(ROUND((floor(epoch(max(ts))) - floor(epoch(min(ts)))) / 60.0, 6) AS DOUBLE) AS minutes_played,
       COUNT(seq) AS activity_count
FROM evd WHERE actor_account_id IS NOT NULL
GROUP BY actor_account_id
