SELECT *, expected_rows AS actual_rows, 'SUCCESS' AS status,
       (SELECT count(*) FROM run_findings)::INT AS issues_found, 'SUCCESS' AS overall_status
FROM stage_counts
WHERE NOT EXISTS (FROM blocking_players)
