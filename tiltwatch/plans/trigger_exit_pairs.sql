-- Every setback paired with an exit of the same account within 10 s.
, exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL),
trig AS (
    SELECT actor_account_id, seq, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die'
                WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN 'broke_item'
                WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN 'lost_duel_pc'
                WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN 'lost_duel_team' END AS kind
    FROM evd WHERE ts IS NOT NULL AND actor_account_id IS NOT NULL
)
SELECT DISTINCT t.actor_account_id, t.kind, t.seq AS trigger_seq, e.seq AS exit_seq, t.ts AS trigger_time, e.ts AS exit_time,
       CAST(floor((epoch_us(e.ts) - epoch_us(t.ts)) / 1000) AS BIGINT) AS gap_ms
FROM trig t JOIN exits e ON e.actor_account_id = t.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
WHERE t.kind IS NOT NULL AND t.seq IS NOT NULL
