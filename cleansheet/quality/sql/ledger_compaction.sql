SELECT min(error_id) AS first_error_id, table_name, error_type, error_description,
       min(error_datetime) AS first_seen, max(error_datetime) AS last_seen, count(*) AS copies,
       count(DISTINCT error_datetime::DATE)::INT AS days_seen
FROM (
    SELECT *, error_datetime::DATE - dense_rank() OVER (
                  PARTITION BY table_name, error_type, error_description ORDER BY error_datetime::DATE)::INT AS episode
    FROM quality_errors WHERE error_datetime IS NOT NULL
)
GROUP BY table_name, error_type, error_description, episode
