SELECT player_id, (row_number() OVER career)::INT AS spell_no, to_team_id AS team_id, transfer_date AS joined_on,
       lead(transfer_date) OVER career AS left_on,
       greatest(coalesce(left_on, DATE '2025-06-15') - transfer_date, 0)::INT AS spell_days
FROM moves
WHERE player_id IS NOT NULL AND transfer_date IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY transfer_date, transfer_id)
