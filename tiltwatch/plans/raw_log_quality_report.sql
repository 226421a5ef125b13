-- Defect counts over raw lines.
WITH g AS (
    SELECT *,
           regexp_full_match(COALESCE(logid, ''), '\s*[+-]?[0-9]+\s*') AS readable,
           TRY_CAST(regexp_extract(logid, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(time AS TIMESTAMP) END AS ts
    FROM game_log
),
k AS (SELECT DISTINCT CAST(logID AS BIGINT) AS id FROM log_types),
f AS (SELECT g.*, k.id IS NOT NULL AS known FROM g LEFT JOIN k ON k.id = g.id),
c AS (
    SELECT COUNT(*) AS total,
           COUNT(*) FILTER (WHERE seq IS NULL) AS null_seq,
           COUNT(*) FILTER (WHERE actor_account_id IS NULL) AS null_account,
           COUNT(*) FILTER (WHERE time IS NULL) AS null_time,
           COUNT(*) FILTER (WHERE time IS NOT NULL AND ts IS NULL) AS bad_time,
           COUNT(*) FILTER (WHERE NOT readable) AS bad_logid,
           COUNT(*) FILTER (WHERE readable AND NOT known) AS unknown_logid,
           COUNT(seq) - COUNT(DISTINCT seq) AS repeated_seq
    FROM f
),
dl AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT seq, time, logid, actor_account_id, log_detail_code, entity_code, target_code, actor_code, link_id FROM game_log))
SELECT 'total' AS "check", total AS lines FROM c
UNION ALL SELECT 'null_seq', null_seq FROM c
UNION ALL SELECT 'null_account', null_account FROM c
UNION ALL SELECT 'null_time', null_time FROM c
UNION ALL SELECT 'bad_time', bad_time FROM c
UNION ALL SELECT 'bad_logid', bad_logid FROM c
UNION ALL SELECT 'unknown_logid', unknown_logid FROM c
UNION ALL SELECT 'repeated_seq', repeated_seq FROM c
UNION ALL SELECT 'exact_copies', c.total - dl.n FROM c, dl
