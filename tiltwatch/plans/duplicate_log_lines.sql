-- Seq numbers on two or more lines, with distinct line variants.
WITH d AS (
    SELECT seq, COUNT(*) AS lines,
           COUNT(DISTINCT (seq, time, logid, actor_account_id, log_detail_code, entity_code, target_code, actor_code, link_id)) AS variants
    FROM game_log WHERE seq IS NOT NULL GROUP BY seq
)
SELECT * FROM d WHERE lines >= 2
