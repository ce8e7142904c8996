SELECT * FROM quality_errors
UNION ALL
SELECT (SELECT coalesce(max(error_id), 0) FROM quality_errors) + row_number() OVER (ORDER BY rule_order),
       table_name, error_type, error_description, TIMESTAMP '2025-06-15 12:00:00'
FROM run_findings
