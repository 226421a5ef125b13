-- Days since last activity relative to the log's last day, active days, distinct events.
, log_end AS (SELECT max(event_date) AS d FROM evd)
SELECT e.actor_account_id, max(e.event_date) AS last_active_date,
       CAST((SELECT d FROM log_end) - max(e.event_date) AS INTEGER) AS recency_days,
       COUNT(DISTINCT e.event_date) AS active_days, COUNT(DISTINCT e.seq) AS events
FROM evd e WHERE e.actor_account_id IS NOT NULL
GROUP BY e.actor_account_id
HAVING max(e.event_date) IS NOT NULL
