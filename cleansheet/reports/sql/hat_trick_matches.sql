SELECT player_id, match_id, player_name, match_date, max(goals) AS goals,
       row_number() OVER (PARTITION BY player_id ORDER BY match_date NULLS LAST, match_id) AS hat_trick_no
FROM player_stats JOIN known_players USING (player_id) JOIN known_matches USING (match_id)
WHERE (home_team_id = away_team_id) IS NOT TRUE
GROUP BY player_id, match_id, player_name, match_date
HAVING max(goals) >= 3
