SELECT r.team_id, season, t.country_key AS country, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points,
       rank() OVER (PARTITION BY season, t.country_key
                    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS place
FROM team_results r JOIN known_teams t ON t.team_id = r.team_id JOIN known_teams o ON o.team_id = r.opponent_id
WHERE match_date IS NOT NULL
GROUP BY r.team_id, season, t.country_key
