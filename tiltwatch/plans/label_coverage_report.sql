-- Label file reconciled with the log's accounts.
WITH la AS (
    SELECT actor_account_id, COUNT(*) AS n, COUNT(DISTINCT (churn_yn, survival_time)) AS v FROM churn_labels GROUP BY 1
),
lg AS (SELECT DISTINCT actor_account_id FROM game_log WHERE actor_account_id IS NOT NULL)
SELECT 'label_lines' AS measure, (SELECT COUNT(*) FROM churn_labels) AS value
UNION ALL SELECT 'labelled_accounts', (SELECT COUNT(*) FROM la)
UNION ALL SELECT 'repeated_label_lines', (SELECT COUNT(*) FROM churn_labels) - (SELECT COUNT(*) FROM la)
UNION ALL SELECT 'conflicting_accounts', (SELECT COUNT(*) FROM la WHERE v >= 2)
UNION ALL SELECT 'labelled_with_events', (SELECT COUNT(*) FROM la JOIN lg USING (actor_account_id))
UNION ALL SELECT 'labelled_without_events', (SELECT COUNT(*) FROM la WHERE actor_account_id NOT IN (SELECT actor_account_id FROM lg))
UNION ALL SELECT 'log_accounts_without_label', (SELECT COUNT(*) FROM lg WHERE actor_account_id NOT IN (SELECT actor_account_id FROM la))
