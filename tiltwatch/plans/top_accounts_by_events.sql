-- The 20 accounts with most rows having a seq; ties by id.
, c AS (SELECT actor_account_id, COUNT(seq) AS events FROM evd WHERE actor_account_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, actor_account_id ASC) AS INTEGER) AS rank, actor_account_id, events
FROM c ORDER BY events DESC, actor_account_id ASC LIMIT 20
