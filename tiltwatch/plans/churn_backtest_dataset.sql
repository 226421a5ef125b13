-- Per weekly cutoff: features of the 28 days before it (interval join inside the period) and silence after it.
, r AS (SELECT * FROM evd WHERE actor_account_id IS NOT NULL AND ts IS NOT NULL),
cut AS (SELECT CAST(d AS DATE) AS cutoff FROM generate_series(DATE '2017-01-30', DATE '2017-02-27', INTERVAL 7 DAY) g(d)),
f AS (SELECT cutoff, r.* FROM cut JOIN r ON r.ts >= cutoff - INTERVAL 28 DAY AND r.ts < cutoff),
e AS (SELECT cutoff, actor_account_id, seq, ts FROM f WHERE LogName_EN = 'LeaveWorld' AND seq IS NOT NULL),
t AS (
    SELECT cutoff, actor_account_id, ts,
           CASE WHEN LogName_EN = 'Die' THEN 'die' WHEN Code = 2 THEN LogName_EN END AS kind
    FROM f WHERE LogName_EN IN ('Die', 'ResultOfTransform', 'DuelEnd(PC)', 'DuelEnd(Team)')
),
x AS (
    SELECT e.cutoff, e.actor_account_id,
           COUNT(DISTINCT CASE WHEN kind = 'die' THEN seq END) AS c1,
           COUNT(DISTINCT CASE WHEN kind = 'ResultOfTransform' THEN seq END) AS c2,
           COUNT(DISTINCT CASE WHEN kind = 'DuelEnd(PC)' THEN seq END) AS c3,
           COUNT(DISTINCT CASE WHEN kind = 'DuelEnd(Team)' THEN seq END) AS c4
    FROM e JOIN t ON t.cutoff = e.cutoff AND t.actor_account_id = e.actor_account_id AND e.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
    GROUP BY 1, 2
),
a AS (SELECT cutoff, actor_account_id, COUNT(DISTINCT event_date) AS active_days, COUNT(DISTINCT seq) AS events, max(event_date) AS last FROM f GROUP BY 1, 2),
later AS (SELECT DISTINCT cutoff, actor_account_id FROM cut JOIN r ON r.ts >= cutoff AND r.ts < cutoff + INTERVAL 28 DAY)
SELECT a.cutoff, a.actor_account_id, coalesce(c1, 0) AS count_die_tilt, coalesce(c2, 0) AS count_broke_item_tilt,
       coalesce(c3, 0) AS lost_duel_pc_tilt, coalesce(c4, 0) AS lost_duel_team_tilt, active_days, events,
       CAST(a.cutoff - last AS INTEGER) AS recency_days, later.cutoff IS NULL AS churned
FROM a LEFT JOIN x USING (cutoff, actor_account_id) LEFT JOIN later USING (cutoff, actor_account_id)
