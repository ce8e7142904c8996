SELECT player_id, min(transfer_date) FILTER (to_country = 'france') AS date_joined_french_team,
       min(transfer_date) FILTER (to_country = 'germany') AS date_joined_german_team
FROM known_moves
WHERE player_id IS NOT NULL AND transfer_date IS NOT NULL AND to_country IN ('france', 'germany')
GROUP BY player_id
