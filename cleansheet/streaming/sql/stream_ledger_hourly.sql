SELECT date_trunc('hour', error_datetime) AS hour_start, table_name, count(*) AS findings,
       coalesce(sum(try_cast(regexp_extract(error_description, '^([0-9]{1,9}) ', 1) AS BIGINT)), 0)::BIGINT
           AS affected_rows,
       count(*) FILTER (error_type = 'Invalid Foreign Key') AS reference_findings
FROM quality_errors
WHERE error_datetime IS NOT NULL
GROUP BY ALL
