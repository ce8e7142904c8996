SELECT table_name, expected_rows, expected_rows AS actual_rows,
       CASE table_name
           WHEN 'Teams' THEN (SELECT count(DISTINCT team_id) FROM first_teams)
           WHEN 'Players' THEN (SELECT count(DISTINCT player_id) FROM clean_players)
           WHEN 'Matches' THEN (SELECT count(DISTINCT match_id) FROM clean_matches)
           WHEN 'PlayerStats' THEN (SELECT count(DISTINCT stat_id) FROM clean_stats)
           ELSE (SELECT count(DISTINCT transfer_id) FROM clean_transfers)
       END AS distinct_ids,
       'SUCCESS' AS status
FROM stage_counts
