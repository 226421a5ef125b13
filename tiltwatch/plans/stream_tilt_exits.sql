-- Exits following a setback within 10 s, with a flag per setback kind.
, exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL),
trig AS (
    SELECT actor_account_id, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die'
                WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN 'broke_item'
                WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN 'lost_duel_pc'
                WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN 'lost_duel_team' END AS kind
    FROM evd WHERE ts IS NOT NULL AND actor_account_id IS NOT NULL
),
pairs AS (
    SELECT e.actor_account_id, e.seq, e.ts, t.kind FROM trig t JOIN exits e
      ON e.actor_account_id = t.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
    WHERE t.kind IS NOT NULL
)
SELECT actor_account_id, seq AS exit_seq, min(ts) AS exit_time,
       bool_or(kind = 'die') AS die, bool_or(kind = 'broke_item') AS broke_item,
       bool_or(kind = 'lost_duel_pc') AS lost_duel_pc, bool_or(kind = 'lost_duel_team') AS lost_duel_team
FROM pairs GROUP BY 1, 2
