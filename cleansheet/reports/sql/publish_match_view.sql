WITH scorers AS (
    SELECT match_id, player_id, sum(goals) AS goals FROM player_stats GROUP BY ALL
)
SELECT match_id, match_date, home.team_name AS home_team, away.team_name AS away_team,
       CASE sign(home_score::BIGINT - away_score) WHEN 1 THEN 'home' WHEN -1 THEN 'away' WHEN 0 THEN 'draw' END
           AS outcome,
       count(player_id) AS player_count, coalesce(sum(goals), 0)::BIGINT AS booked_goals,
       first(player_id ORDER BY goals DESC, player_id) FILTER (goals > 0 AND player_id IS NOT NULL) AS top_scorer_id
FROM fixtures
JOIN known_teams home ON home.team_id = home_team_id
JOIN known_teams away ON away.team_id = away_team_id
LEFT JOIN scorers USING (match_id)
GROUP BY ALL
