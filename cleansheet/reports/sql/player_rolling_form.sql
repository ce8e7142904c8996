SELECT *, sum(goals) OVER (career ROWS 4 PRECEDING)::BIGINT AS goals_last_5,
       sum(minutes_played) OVER (career ROWS 4 PRECEDING)::BIGINT AS minutes_last_5,
       (sum(goals) OVER career)::BIGINT AS career_goals,
       (match_date - lag(match_date) OVER career)::INT AS rest_days
FROM (
    SELECT player_id, match_id, match_date, coalesce(sum(goals), 0)::BIGINT AS goals,
           coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played
    FROM player_stats JOIN fixtures USING (match_id)
    WHERE player_id IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id)
