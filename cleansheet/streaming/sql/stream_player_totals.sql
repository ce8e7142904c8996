SELECT player_id, count(*) AS stat_rows, coalesce(sum(goals), 0)::BIGINT AS total_goals,
       coalesce(sum(assists), 0)::BIGINT AS total_assists, coalesce(sum(minutes_played), 0)::BIGINT AS total_minutes,
       coalesce(sign(total_minutes)
                * ((200 * abs(total_minutes) + count(minutes_played)) // nullif(2 * count(minutes_played), 0)),
                0)::DOUBLE / 100 AS average_minutes_played,
       (total_minutes > 300)::INT AS played_over_300_min,
       coalesce(max(goals) >= 3, false)::INT AS scored_3_plus_goals_in_match
FROM player_stats
WHERE player_id IS NOT NULL
GROUP BY player_id
