-- Row counts of the five stored tables.
, days AS (SELECT DISTINCT actor_account_id, event_date FROM evd WHERE actor_account_id IS NOT NULL),
daily AS (SELECT DISTINCT actor_account_id, event_date AS date FROM evd WHERE event_date IS NOT NULL),
exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL),
act AS (SELECT DISTINCT actor_account_id FROM evd WHERE actor_account_id IS NOT NULL)
SELECT 'consolidated_events' AS table_name, (SELECT COUNT(*) FROM consolidated) AS row_count
UNION ALL SELECT 'ranked_dates', (SELECT COUNT(*) FROM days)
UNION ALL SELECT 'tilt_agg', (SELECT COUNT(*) FROM act JOIN churn_labels USING (actor_account_id))
UNION ALL SELECT 'frequency_table', (SELECT COUNT(DISTINCT COALESCE(actor_account_id, '<null>')) FROM evd)
UNION ALL SELECT 'time_series_table', (SELECT 28 * COUNT(DISTINCT COALESCE(actor_account_id, '<null>')) FROM daily)
