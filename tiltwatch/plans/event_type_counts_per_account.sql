-- Distinct seq per account and event name.
SELECT actor_account_id, LogName_EN, COUNT(DISTINCT seq) AS events
FROM evd WHERE actor_account_id IS NOT NULL AND seq IS NOT NULL
GROUP BY 1, 2
