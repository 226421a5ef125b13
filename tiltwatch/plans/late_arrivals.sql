-- Lines more than an hour behind the latest time of the account's smaller seq numbers.
WITH l AS (
    SELECT DISTINCT actor_account_id, seq,
           TRY_CAST(regexp_extract(seq, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS seq_no,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(time AS TIMESTAMP) END AS event_time
    FROM game_log WHERE actor_account_id IS NOT NULL
),
v AS (SELECT * FROM l WHERE seq_no IS NOT NULL AND event_time IS NOT NULL),
a AS (
    SELECT v.actor_account_id, v.seq, v.event_time,
           (SELECT max(p.event_time) FROM v p WHERE p.actor_account_id = v.actor_account_id AND p.seq_no < v.seq_no) AS ahead
    FROM v
)
SELECT actor_account_id, seq, event_time, (epoch_us(ahead) - epoch_us(event_time)) / 1e6 AS behind_s
FROM a WHERE ahead > event_time + INTERVAL 1 HOUR
