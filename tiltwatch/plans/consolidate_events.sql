-- The consolidated table itself.
SELECT seq, entity_code, target_code, log_detail_code, time, actor_account_id,
       LogName_EN, Log_Detail_Name, CAST(Code AS INTEGER) AS Code, Code_Description
FROM consolidated
