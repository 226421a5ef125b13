-- Distinct exits within 10 s at or after a trigger of the same account (interval join).
, exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL),
trig AS (SELECT actor_account_id, ts FROM evd WHERE LogName_EN = 'ResultOfTransform' AND Code = 2 AND ts IS NOT NULL)
SELECT e.actor_account_id, COUNT(DISTINCT e.seq) AS count_broke_item_tilt
FROM trig t JOIN exits e ON e.actor_account_id = t.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
WHERE e.actor_account_id IS NOT NULL
GROUP BY 1
