WITH records (table_name, record_id, row_no, version) AS (
    SELECT 'Teams', team_id, row_no, dense_rank() OVER (ORDER BY team_name, country, city, stadium, manager)
    FROM teams
    UNION ALL
    SELECT 'Players', player_id, row_no,
           dense_rank() OVER (ORDER BY player_name, team_id, date_of_birth, contract_until, nationality,
                                       field_position, market_value, notes)
    FROM players
    UNION ALL
    SELECT 'Matches', match_id, row_no,
           dense_rank() OVER (ORDER BY home_team_id, away_team_id, match_date, home_score, away_score, referee, stadium)
    FROM team_matches
    UNION ALL
    SELECT 'PlayerTransfers', transfer_id, row_no,
           dense_rank() OVER (ORDER BY player_id, from_team_id, to_team_id, transfer_date, transfer_fee, contract_years)
    FROM player_transfers
)
SELECT table_name, record_id, count(*) AS copies, count(DISTINCT version) AS versions,
       min(row_no) AS kept_row_no, max(row_no) AS last_row_no
FROM records
GROUP BY ALL
HAVING copies > 1
