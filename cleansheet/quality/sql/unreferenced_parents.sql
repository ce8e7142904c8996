SELECT 'Teams' AS table_name, team_id AS record_id, row_no FROM known_teams ANTI JOIN known_players USING (team_id)
UNION ALL
SELECT 'Players', player_id, row_no FROM known_players ANTI JOIN player_stats USING (player_id)
UNION ALL
SELECT 'Matches', match_id, row_no FROM known_matches ANTI JOIN player_stats USING (match_id)
