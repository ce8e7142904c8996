SELECT player_id, player_name, p.team_id, team_name, contract_until,
       (DATE '2025-06-15' - contract_until::DATE)::INT AS days_expired
FROM first_players p LEFT JOIN first_teams t ON t.team_id = p.team_id
WHERE contract_until < TIMESTAMP '2025-06-15 12:00:00'
