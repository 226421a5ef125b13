-- Events followed by an exit of the same account within 10 s, per name and code, against all events.
, r AS (SELECT actor_account_id AS a, seq, ts, LogName_EN, Code FROM evd WHERE actor_account_id IS NOT NULL AND seq IS NOT NULL AND ts IS NOT NULL),
c AS (
    SELECT r.*, EXISTS (SELECT 1 FROM r e WHERE e.a = r.a AND e.LogName_EN = 'LeaveWorld' AND e.ts BETWEEN r.ts AND r.ts + INTERVAL 10 SECOND) AS hit
    FROM r WHERE LogName_EN IS DISTINCT FROM 'LeaveWorld'
),
o AS (SELECT COUNT(DISTINCT CASE WHEN hit THEN seq END) / COUNT(DISTINCT seq) AS rate FROM c)
SELECT LogName_EN, Code, COUNT(DISTINCT seq) AS occurrences, COUNT(DISTINCT CASE WHEN hit THEN seq END) AS followed,
       COUNT(DISTINCT CASE WHEN hit THEN seq END) / COUNT(DISTINCT seq) AS exit_rate,
       COUNT(DISTINCT CASE WHEN hit THEN seq END) / COUNT(DISTINCT seq) / NULLIF(any_value(o.rate), 0) AS lift
FROM c, o GROUP BY LogName_EN, Code
