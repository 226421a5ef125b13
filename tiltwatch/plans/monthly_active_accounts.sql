-- Distinct accounts and account-days per calendar month.
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
       COUNT(DISTINCT actor_account_id) AS active_accounts,
       COUNT(DISTINCT (actor_account_id, event_date)) AS active_account_days
FROM evd WHERE actor_account_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY 1
