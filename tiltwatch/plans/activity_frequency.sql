-- Distinct active days and months per account, NULL account as its own group.
SELECT actor_account_id,
       COUNT(DISTINCT event_date) AS frequency_days,
       COUNT(DISTINCT date_trunc('month', event_date)) AS frequency_months
FROM evd
GROUP BY actor_account_id
