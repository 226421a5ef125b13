-- Raw logid texts with no dictionary match.
WITH g AS (
    SELECT logid, regexp_full_match(COALESCE(logid, ''), '\s*[+-]?[0-9]+\s*') AS readable,
           TRY_CAST(regexp_extract(logid, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id
    FROM game_log
),
k AS (SELECT DISTINCT CAST(logID AS BIGINT) AS id FROM log_types)
SELECT logid, readable, COUNT(*) AS lines
FROM g WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.id = g.id)
GROUP BY logid, readable
