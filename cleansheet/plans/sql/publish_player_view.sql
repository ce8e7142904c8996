WITH summed AS (
    SELECT p.player_id, p.player_name, p.team_id, p.date_of_birth,
           coalesce(sum(s.goals), 0)::BIGINT AS goals, coalesce(sum(s.assists), 0)::BIGINT AS assists,
           coalesce(sum(s.minutes_played), 0)::BIGINT AS played, count(s.minutes_played) AS timed,
           max(s.goals) AS most_goals
    FROM clean_players p LEFT JOIN clean_stats s ON s.player_id = p.player_id
    GROUP BY ALL
),
arrivals AS (
    SELECT x.player_id, x.transfer_date, t.country_key
    FROM clean_transfers x JOIN known_teams t ON t.team_id = x.to_team_id
)
SELECT player_id, player_name, t.team_name AS current_team, goals AS total_goals, assists AS total_assists,
       coalesce(sign(played) * ((200 * abs(played) + timed) // nullif(2 * timed, 0)), 0)::DOUBLE / 100
           AS average_minutes_played,
       (played > 300)::INT AS played_over_300_min,
       coalesce(2025 - year(date_of_birth) BETWEEN 25 AND 30, false)::INT AS age_between_25_and_30,
       coalesce(most_goals >= 3, false)::INT AS scored_3_plus_goals_in_match,
       format('{} match {} min', played // 90, played % 90) AS estimated_matches_played,
       coalesce(t.country_key = 'france', false)::INT AS played_in_france,
       (SELECT min(transfer_date) FROM arrivals a WHERE a.player_id = p.player_id AND a.country_key = 'france')
           AS date_joined_french_team,
       coalesce(t.country_key = 'germany', false)::INT AS played_in_germany,
       (SELECT min(transfer_date) FROM arrivals a WHERE a.player_id = p.player_id AND a.country_key = 'germany')
           AS date_joined_german_team
FROM summed p LEFT JOIN known_teams t USING (team_id)
