-- Every raw line with the first failing check.
WITH g AS (
    SELECT *,
           regexp_full_match(COALESCE(logid, ''), '\s*[+-]?[0-9]+\s*') AS readable,
           TRY_CAST(regexp_extract(logid, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(time AS TIMESTAMP) END AS ts
    FROM game_log
),
k AS (SELECT DISTINCT CAST(logID AS BIGINT) AS id FROM log_types)
SELECT seq, time, logid, actor_account_id, log_detail_code, entity_code, target_code, actor_code, link_id,
       CASE WHEN seq IS NULL THEN 'null_seq'
            WHEN actor_account_id IS NULL THEN 'null_account'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN NOT readable THEN 'bad_logid'
            WHEN k.id IS NULL THEN 'unknown_logid' END AS reason
FROM g LEFT JOIN k ON k.id = g.id
