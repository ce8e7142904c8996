SELECT match_id, home_score::BIGINT + away_score AS score_goals, coalesce(sum(goals), 0)::BIGINT AS booked_goals,
       booked_goals - score_goals AS difference, count(*) AS stat_rows, count(*) - count(goals) AS null_goal_rows
FROM fixtures JOIN player_stats USING (match_id)
GROUP BY match_id, home_score, away_score
HAVING difference <> 0
