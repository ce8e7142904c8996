SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings, count(*) FILTER (scored > conceded) AS a_wins,
       count(*) FILTER (scored < conceded) AS b_wins, count(*) FILTER (scored = conceded) AS draws,
       sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals, max(match_date) AS last_meeting
FROM team_results
WHERE team_id < opponent_id
GROUP BY ALL
