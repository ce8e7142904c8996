SELECT team_id, team_name, count(player_id) AS squad_size,
       count(*) FILTER (2025 - year(date_of_birth) BETWEEN 25 AND 30) AS aged_25_to_30,
       count(*) FILTER (minutes_played > 300) AS regulars,
       count(*) FILTER (contract_until < TIMESTAMP '2025-06-15 12:00:00') AS expired_contracts,
       coalesce(sum(goals), 0)::BIGINT AS total_goals, sum(market_value) AS squad_value
FROM known_teams LEFT JOIN careers USING (team_id)
GROUP BY team_id, team_name
