WITH links (child_table, child_column, parent_table) AS (VALUES
    ('Players', 'team_id', 'Teams'), ('Matches', 'home_team_id', 'Teams'), ('Matches', 'away_team_id', 'Teams'),
    ('PlayerStats', 'player_id', 'Players'), ('PlayerStats', 'match_id', 'Matches'),
    ('PlayerTransfers', 'player_id', 'Players'), ('PlayerTransfers', 'from_team_id', 'Teams'),
    ('PlayerTransfers', 'to_team_id', 'Teams')
),
cells (child_table, child_column, id) AS (
    SELECT 'Players', 'team_id', team_id FROM clean_players
    UNION ALL SELECT 'Matches', 'home_team_id', home_team_id FROM clean_matches
    UNION ALL SELECT 'Matches', 'away_team_id', away_team_id FROM clean_matches
    UNION ALL SELECT 'PlayerStats', 'player_id', player_id FROM clean_stats
    UNION ALL SELECT 'PlayerStats', 'match_id', match_id FROM clean_stats
    UNION ALL SELECT 'PlayerTransfers', 'player_id', player_id FROM clean_transfers
    UNION ALL SELECT 'PlayerTransfers', 'from_team_id', from_team_id FROM clean_transfers
    UNION ALL SELECT 'PlayerTransfers', 'to_team_id', to_team_id FROM clean_transfers
),
parents (parent, parent_id) AS (
    SELECT 'Teams', team_id FROM first_teams
    UNION ALL SELECT 'Players', player_id FROM clean_players
    UNION ALL SELECT 'Matches', match_id FROM clean_matches
)
SELECT child_table, child_column, parent_table, count(id) AS checked_rows,
       count(id) FILTER (parent_id IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (parent_id IS NULL) AS orphan_keys
FROM links
LEFT JOIN cells USING (child_table, child_column)
LEFT JOIN parents ON parent = parent_table AND parent_id = id
GROUP BY ALL
