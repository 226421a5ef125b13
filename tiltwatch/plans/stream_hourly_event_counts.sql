-- Decoded rows per UTC hour and event name, unparseable times skipped.
SELECT date_trunc('hour', ts) AS window_start, LogName_EN, COUNT(*) AS rows
FROM evd WHERE ts IS NOT NULL GROUP BY 1, 2
