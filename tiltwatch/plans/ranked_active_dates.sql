-- Distinct active days per account, newest ranked 1, the NULL day last.
, days AS (
    SELECT DISTINCT actor_account_id, event_date FROM evd WHERE actor_account_id IS NOT NULL
)
SELECT actor_account_id, event_date AS distinct_date,
       CAST(row_number() OVER (PARTITION BY actor_account_id ORDER BY event_date DESC NULLS LAST) AS INTEGER) AS rank_number
FROM days
