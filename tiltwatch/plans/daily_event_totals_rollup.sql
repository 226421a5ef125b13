-- Rows per (day, name), per day, and overall.
SELECT 'name' AS level, event_date, LogName_EN, COUNT(*) AS rows FROM evd GROUP BY 2, 3
UNION ALL
SELECT 'day', event_date, NULL, COUNT(*) FROM evd GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*) FROM evd
