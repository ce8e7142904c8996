WITH meetings (team_id, opponent_id) AS (
    SELECT home_team_id, away_team_id FROM fixtures UNION ALL SELECT away_team_id, home_team_id FROM fixtures
),
winners AS (
    SELECT m.team_id, o.country_key AS winner
    FROM meetings m JOIN known_teams o ON o.team_id = m.opponent_id
    WHERE o.country IS NOT NULL
    GROUP BY m.team_id, o.country_key
    QUALIFY row_number() OVER (PARTITION BY m.team_id ORDER BY count(*) DESC, o.country_key) = 1
)
SELECT team_id, team_name IS NULL AS lacks_name, country IS NULL AS lacks_country,
       (SELECT count(*) FROM known_players p WHERE p.team_id = t.team_id) AS player_count,
       CASE WHEN country IS NULL THEN winner END AS suggested_country
FROM known_teams t LEFT JOIN winners USING (team_id)
WHERE team_name IS NULL OR country IS NULL
