SELECT table_name, extracted_rows, extracted_rows - distinct_rows AS repeats,
       distinct_rows - transformed_rows AS broken_rules, transformed_rows - expected_rows AS broken_references,
       expected_rows AS clean_rows, expected_rows - cascade_rows AS orphans
FROM stage_counts
JOIN cascade_counts USING (table_name, transformed_rows)
JOIN (VALUES
    ('Teams', (SELECT count(*) FROM first_teams)),
    ('Players', (SELECT count(*) FROM first_players)),
    ('Matches', (SELECT count(*) FROM first_matches)),
    ('PlayerStats', (SELECT count(*) FROM player_stats)),
    ('PlayerTransfers', (SELECT count(*) FROM first_transfers))
) AS first_rows (table_name, distinct_rows) USING (table_name)
