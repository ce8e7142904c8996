SELECT player_id, match_id, count(*) AS stat_rows,
       count(DISTINCT [goals, assists, yellow_cards, red_cards, minutes_played]) AS versions,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played,
       count(*) FILTER (red_cards > 0) >= 2 AS breaks_red_limit
FROM player_stats
WHERE player_id IS NOT NULL AND match_id IS NOT NULL
GROUP BY player_id, match_id
HAVING stat_rows > 1
