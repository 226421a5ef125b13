-- Category and raw code of decoded rows without a code match.
SELECT Log_Detail_Name, log_detail_code, COUNT(*) AS rows
FROM consolidated WHERE Log_Detail_Name IS NOT NULL AND Code IS NULL
GROUP BY 1, 2
