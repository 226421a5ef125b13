-- Churn rate of labelled rows per tilt level.
, exits AS (
    SELECT actor_account_id, seq, ts FROM evd WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL AND ts IS NOT NULL
),
trig AS (
    SELECT actor_account_id, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die'
                WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN 'broke_item'
                WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN 'lost_duel_pc'
                WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN 'lost_duel_team' END AS kind
    FROM evd WHERE ts IS NOT NULL AND actor_account_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT t.actor_account_id, t.kind, e.seq
    FROM trig t JOIN exits e
      ON e.actor_account_id = t.actor_account_id
     AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
    WHERE t.kind IS NOT NULL
),
tilt AS (
    SELECT actor_account_id,
           COUNT(*) FILTER (WHERE kind = 'die') AS count_die_tilt,
           COUNT(*) FILTER (WHERE kind = 'broke_item') AS count_broke_item_tilt,
           COUNT(*) FILTER (WHERE kind = 'lost_duel_pc') AS lost_duel_pc_tilt,
           COUNT(*) FILTER (WHERE kind = 'lost_duel_team') AS lost_duel_team_tilt
    FROM pairs GROUP BY actor_account_id
),
act AS (
    SELECT actor_account_id,
           ROUND((floor(epoch(max(ts))) - floor(epoch(min(ts)))) / 60.0, 6) AS minutes_played,
           COUNT(seq) AS activity_count
    FROM evd WHERE actor_account_id IS NOT NULL GROUP BY actor_account_id
),
ft AS (
SELECT a.actor_account_id,
       COALESCE(t.count_die_tilt, 0) AS count_die_tilt,
       COALESCE(t.count_broke_item_tilt, 0) AS count_broke_item_tilt,
       COALESCE(t.lost_duel_pc_tilt, 0) AS lost_duel_pc_tilt,
       COALESCE(t.lost_duel_team_tilt, 0) AS lost_duel_team_tilt,
       CAST(a.minutes_played AS DOUBLE) AS minutes_played, a.activity_count,
       l.churn_yn, l.survival_time
FROM act a
LEFT JOIN tilt t ON t.actor_account_id = a.actor_account_id
JOIN churn_labels l ON l.actor_account_id = a.actor_account_id
),
lv AS (
    SELECT CASE WHEN tilt = 0 THEN '0' WHEN tilt = 1 THEN '1' WHEN tilt <= 4 THEN '2-4' ELSE '5+' END AS level, trim(churn_yn) AS c
    FROM (SELECT count_die_tilt + count_broke_item_tilt + lost_duel_pc_tilt + lost_duel_team_tilt AS tilt, churn_yn FROM ft)
    WHERE trim(churn_yn) IN ('0', '1')
)
SELECT level, COUNT(*) AS accounts, COUNT(*) FILTER (WHERE c = '1') AS churned,
       COUNT(*) FILTER (WHERE c = '1') / COUNT(*) AS churn_rate
FROM lv GROUP BY level
