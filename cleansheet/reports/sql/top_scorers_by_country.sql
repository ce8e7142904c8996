SELECT player_id, country_key AS country,
       rank() OVER (PARTITION BY country_key ORDER BY goals DESC, assists DESC)::INT AS place,
       player_name, goals AS total_goals, assists AS total_assists
FROM careers JOIN known_teams USING (team_id)
WHERE country_key IS NOT NULL AND goals > 0
QUALIFY place <= 10
