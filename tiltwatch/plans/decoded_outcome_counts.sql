-- Rows and accounts per decoded outcome.
SELECT LogName_EN, Log_Detail_Name, CAST(Code AS INTEGER) AS Code, Code_Description, COUNT(*) AS rows,
       COUNT(DISTINCT actor_account_id) AS accounts
FROM consolidated GROUP BY 1, 2, 3, 4
