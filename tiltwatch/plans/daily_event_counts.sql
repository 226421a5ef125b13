-- Distinct seq of the five kinds per account group and active day.
SELECT actor_account_id, event_date AS date,
       COUNT(DISTINCT CASE WHEN LogName_EN = 'Die' THEN seq END) AS die_count,
       COUNT(DISTINCT CASE WHEN LogName_EN = 'LeaveWorld' THEN seq END) AS leave_world_count,
       COUNT(DISTINCT CASE WHEN LogName_EN = 'ResultOfTransform' AND Code = 2 THEN seq END) AS break_item_count,
       COUNT(DISTINCT CASE WHEN LogName_EN = 'DuelEnd(PC)' AND Code = 2 THEN seq END) AS lost_duel_pc_count,
       COUNT(DISTINCT CASE WHEN LogName_EN = 'DuelEnd(Team)' AND Code = 2 THEN seq END) AS lost_duel_team_count
FROM evd WHERE event_date IS NOT NULL
GROUP BY actor_account_id, event_date
