WITH cells (parent_table, link, missing_id) AS (
    SELECT 'Teams', 1, team_id FROM players
    UNION ALL SELECT 'Teams', 2, home_team_id FROM team_matches
    UNION ALL SELECT 'Teams', 3, away_team_id FROM team_matches
    UNION ALL SELECT 'Teams', 4, from_team_id FROM player_transfers
    UNION ALL SELECT 'Teams', 5, to_team_id FROM player_transfers
    UNION ALL SELECT 'Players', 6, player_id FROM player_stats
    UNION ALL SELECT 'Players', 7, player_id FROM player_transfers
    UNION ALL SELECT 'Matches', 8, match_id FROM player_stats
),
parents (parent_table, missing_id) AS (
    SELECT 'Teams', team_id FROM teams
    UNION ALL SELECT 'Players', player_id FROM players
    UNION ALL SELECT 'Matches', match_id FROM team_matches
)
SELECT parent_table, missing_id, count(*) AS reference_count, count(DISTINCT link)::INT AS column_count
FROM cells ANTI JOIN parents USING (parent_table, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
