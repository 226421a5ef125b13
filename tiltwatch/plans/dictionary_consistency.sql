-- Dictionary findings: repeated ids, missing and unused categories.
WITH r AS (
    SELECT 'repeated_logid' AS problem, CAST(logID AS VARCHAR) AS item, COUNT(*) AS rows FROM log_types GROUP BY logID HAVING COUNT(*) >= 2
),
m AS (
    SELECT 'missing_category', Log_Detail_Code, COUNT(*) FROM log_types
    WHERE Log_Detail_Code IS NOT NULL AND Log_Detail_Code NOT IN (SELECT Category FROM log_codes)
    GROUP BY Log_Detail_Code
),
u AS (
    SELECT 'unused_category', Category, COUNT(*) FROM log_codes
    WHERE Category NOT IN (SELECT Log_Detail_Code FROM log_types WHERE Log_Detail_Code IS NOT NULL)
    GROUP BY Category
)
SELECT * FROM r UNION ALL SELECT * FROM m UNION ALL SELECT * FROM u
