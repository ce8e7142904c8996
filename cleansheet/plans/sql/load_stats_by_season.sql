SELECT season, count(*) AS stat_rows, count(DISTINCT s.match_id) AS match_count,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played
FROM player_stats s LEFT JOIN known_matches m ON m.match_id = s.match_id
GROUP BY season
