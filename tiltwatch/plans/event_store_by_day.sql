-- Consolidated rows per UTC event day, NULL day included.
SELECT event_date, COUNT(*) AS rows FROM evd GROUP BY event_date
