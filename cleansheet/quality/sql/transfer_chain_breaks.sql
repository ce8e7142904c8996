WITH chained AS (
    SELECT m.*, p.team_id, lag(to_team_id) OVER career AS came_from, lead(transfer_id) OVER career IS NULL AS is_last
    FROM moves m JOIN known_players p USING (player_id)
    WHERE transfer_date <= DATE '2025-06-15'
    WINDOW career AS (PARTITION BY player_id ORDER BY transfer_date, transfer_id)
)
SELECT transfer_id, 'origin' AS break_type, player_id, came_from AS expected_team_id, from_team_id AS found_team_id
FROM chained WHERE came_from <> from_team_id
UNION ALL
SELECT transfer_id, 'current', player_id, to_team_id, team_id
FROM chained WHERE is_last AND to_team_id IS DISTINCT FROM team_id
