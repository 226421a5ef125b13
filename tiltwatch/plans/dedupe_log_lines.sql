-- One row per distinct raw line.
WITH d AS (SELECT DISTINCT seq, time, logid, actor_account_id, log_detail_code, entity_code, target_code, actor_code, link_id FROM game_log)
SELECT * FROM d
