-- Exits, tilt exits and their share per account.
, exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND actor_account_id IS NOT NULL),
trig AS (
    SELECT actor_account_id, seq, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die'
                WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN 'broke_item'
                WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN 'lost_duel_pc'
                WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN 'lost_duel_team' END AS kind
    FROM evd WHERE ts IS NOT NULL AND actor_account_id IS NOT NULL
),
tilted AS (
    SELECT DISTINCT e.actor_account_id, e.seq FROM trig t JOIN exits e
      ON e.actor_account_id = t.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
    WHERE t.kind IS NOT NULL
),
ex AS (SELECT actor_account_id, COUNT(DISTINCT seq) AS exits FROM exits GROUP BY 1),
tl AS (SELECT actor_account_id, COUNT(*) AS tilt_exits FROM tilted GROUP BY 1)
SELECT ex.actor_account_id, ex.exits, COALESCE(tl.tilt_exits, 0) AS tilt_exits, COALESCE(tl.tilt_exits, 0) / ex.exits AS tilt_share
FROM ex LEFT JOIN tl USING (actor_account_id)
