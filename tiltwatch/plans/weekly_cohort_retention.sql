-- Cohort = Monday of an account's first week; active share in each later week with activity.
, aw AS (
    SELECT DISTINCT actor_account_id, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM evd WHERE actor_account_id IS NOT NULL AND event_date IS NOT NULL
),
coh AS (SELECT actor_account_id, min(week) AS cohort_week FROM aw GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM coh GROUP BY 1),
weeks AS (SELECT DISTINCT week FROM aw),
act AS (
    SELECT c.cohort_week, a.week, COUNT(*) AS active FROM aw a JOIN coh c USING (actor_account_id) GROUP BY 1, 2
)
SELECT s.cohort_week, CAST((w.week - s.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       COALESCE(a.active, 0) AS active, COALESCE(a.active, 0) / s.cohort_size AS retention
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week
LEFT JOIN act a ON a.cohort_week = s.cohort_week AND a.week = w.week
