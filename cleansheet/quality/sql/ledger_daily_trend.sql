WITH days AS (
    SELECT error_datetime::DATE AS log_date, table_name, error_type, count(*) AS findings,
           sum(split_part(error_description, ' ', 1)::BIGINT)::BIGINT AS affected_rows
    FROM quality_errors
    WHERE error_datetime IS NOT NULL AND regexp_matches(error_description, '^[0-9]{1,9} ')
    GROUP BY ALL
)
SELECT d.*, d.affected_rows / d.findings AS mean_size, sum(e.affected_rows) / sum(e.findings) AS baseline,
       coalesce(d.affected_rows * sum(e.findings) > 5 * sum(e.affected_rows) * d.findings, false) AS is_spike
FROM days d
LEFT JOIN days e ON e.table_name IS NOT DISTINCT FROM d.table_name AND e.error_type IS NOT DISTINCT FROM d.error_type
                AND d.log_date - e.log_date BETWEEN 1 AND 7
GROUP BY d.log_date, d.table_name, d.error_type, d.findings, d.affected_rows
