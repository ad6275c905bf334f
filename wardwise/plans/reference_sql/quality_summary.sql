-- Audit rows of the last seven days by table, check and result.
SELECT table_name, check_name, check_result, count(*) AS check_count, max(check_date) AS last_check_date
FROM quality_audit_log
WHERE check_date >= TIMESTAMP '2024-12-25 12:00:00'
GROUP BY table_name, check_name, check_result
