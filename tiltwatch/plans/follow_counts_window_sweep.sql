-- Tilt counts per account at 10, 60, 300 and 3600 seconds.
, exits AS (SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL),
trig AS (
    SELECT actor_account_id, seq, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die'
                WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN 'broke_item'
                WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN 'lost_duel_pc'
                WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN 'lost_duel_team' END AS kind
    FROM evd WHERE ts IS NOT NULL AND actor_account_id IS NOT NULL
),
w AS (SELECT unnest([10, 60, 300, 3600]) AS window_s),
pairs AS (
    SELECT DISTINCT e.actor_account_id, w.window_s, t.kind, e.seq FROM trig t JOIN exits e
      ON e.actor_account_id = t.actor_account_id AND e.ts >= t.ts
    JOIN w ON e.ts <= t.ts + to_seconds(w.window_s)
    WHERE t.kind IS NOT NULL
),
c AS (
    SELECT actor_account_id, window_s,
           COUNT(*) FILTER (WHERE kind = 'die') AS count_die_tilt,
           COUNT(*) FILTER (WHERE kind = 'broke_item') AS count_broke_item_tilt,
           COUNT(*) FILTER (WHERE kind = 'lost_duel_pc') AS lost_duel_pc_tilt,
           COUNT(*) FILTER (WHERE kind = 'lost_duel_team') AS lost_duel_team_tilt
    FROM pairs GROUP BY 1, 2
),
a AS (SELECT DISTINCT actor_account_id FROM evd WHERE actor_account_id IS NOT NULL)
SELECT a.actor_account_id, CAST(w.window_s AS INTEGER) AS window_s,
       COALESCE(c.count_die_tilt, 0) AS count_die_tilt, COALESCE(c.count_broke_item_tilt, 0) AS count_broke_item_tilt,
       COALESCE(c.lost_duel_pc_tilt, 0) AS lost_duel_pc_tilt, COALESCE(c.lost_duel_team_tilt, 0) AS lost_duel_team_tilt
FROM a CROSS JOIN w LEFT JOIN c ON c.actor_account_id = a.actor_account_id AND c.window_s = w.window_s
