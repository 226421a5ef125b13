-- Lost solo duels followed by an exit within an hour, for every account with rows.
, exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL),
trig AS (SELECT actor_account_id, ts FROM evd WHERE LogName_EN = 'DuelEnd(PC)' AND Code = 2 AND ts IS NOT NULL),
hits AS (
    SELECT e.actor_account_id, COUNT(DISTINCT e.seq) AS followed
    FROM trig t JOIN exits e ON e.actor_account_id = t.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 3600 SECOND
    GROUP BY 1
),
accts AS (SELECT DISTINCT actor_account_id FROM evd WHERE actor_account_id IS NOT NULL)
SELECT a.actor_account_id, COALESCE(h.followed, 0) AS followed FROM accts a LEFT JOIN hits h USING (actor_account_id)
