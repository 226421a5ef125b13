-- Shared prefix: raw lines decoded through both dictionaries, with parsed UTC time and day.
WITH consolidated AS (
    SELECT g.seq, g.entity_code, g.target_code, g.log_detail_code, g.time, g.actor_account_id,
           t.LogName_EN, t.Log_Detail_Code AS Log_Detail_Name, c.Code, c.Code_Description
    FROM game_log g
    JOIN log_types t
      ON t.logID = TRY_CAST(regexp_extract(g.logid, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
    LEFT JOIN log_codes c
      ON c.Category = t.Log_Detail_Code
     AND c.Code = TRY_CAST(regexp_extract(g.log_detail_code, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
),
ev AS (
    SELECT *,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(time AS TIMESTAMP) END AS ts
    FROM consolidated
),
evd AS (
    SELECT *, CAST(ts AS DATE) AS event_date FROM ev
)
