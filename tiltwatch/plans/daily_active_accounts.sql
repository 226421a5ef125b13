-- Distinct accounts and rows per UTC day.
SELECT event_date, COUNT(DISTINCT actor_account_id) AS active_accounts, COUNT(*) AS events
FROM evd WHERE actor_account_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_date
