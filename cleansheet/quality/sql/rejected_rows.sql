SELECT 'Teams' AS table_name, row_no, team_id AS record_id, 'duplicate_key' AS reason, NULL::VARCHAR AS bad_columns
FROM teams ANTI JOIN first_teams USING (row_no)
UNION ALL
SELECT 'Players', row_no, player_id, 'duplicate_key', NULL FROM players ANTI JOIN first_players USING (row_no)
UNION ALL
SELECT 'Matches', row_no, match_id, 'duplicate_key', NULL FROM team_matches ANTI JOIN first_matches USING (row_no)
UNION ALL
SELECT 'PlayerTransfers', row_no, transfer_id, 'duplicate_key', NULL
FROM player_transfers ANTI JOIN first_transfers USING (row_no)
UNION ALL
SELECT 'Matches', row_no, match_id, 'same_team', NULL FROM first_matches WHERE home_team_id = away_team_id
UNION ALL
SELECT 'PlayerTransfers', row_no, transfer_id, 'same_team', NULL FROM first_transfers WHERE from_team_id = to_team_id
UNION ALL
SELECT 'Players', row_no, player_id, 'invalid_reference', 'team_id' FROM checked_players WHERE NOT team_ok
UNION ALL
SELECT 'Matches', row_no, match_id, 'invalid_reference',
       concat_ws(',', if(home_ok, NULL, 'home_team_id'), if(away_ok, NULL, 'away_team_id'))
FROM checked_matches WHERE NOT (home_ok AND away_ok)
UNION ALL
SELECT 'PlayerStats', NULL, stat_id, 'invalid_reference',
       concat_ws(',', if(player_ok, NULL, 'player_id'), if(match_ok, NULL, 'match_id'))
FROM checked_stats WHERE NOT (player_ok AND match_ok)
UNION ALL
SELECT 'PlayerTransfers', row_no, transfer_id, 'invalid_reference',
       concat_ws(',', if(player_ok, NULL, 'player_id'), if(from_ok, NULL, 'from_team_id'),
                 if(to_ok, NULL, 'to_team_id'))
FROM checked_transfers WHERE NOT (player_ok AND from_ok AND to_ok)
