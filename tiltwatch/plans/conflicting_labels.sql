-- Accounts whose label lines disagree.
WITH c AS (
    SELECT actor_account_id, COUNT(*) AS lines, COUNT(DISTINCT (churn_yn, survival_time)) AS variants
    FROM churn_labels GROUP BY 1
)
SELECT * FROM c WHERE variants >= 2
