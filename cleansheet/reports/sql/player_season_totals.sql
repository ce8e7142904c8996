SELECT *, CASE WHEN minutes_played > 0 THEN 90 * goals / minutes_played END AS goals_per_90
FROM (
    SELECT player_id, season, count(DISTINCT match_id) AS appearances, coalesce(sum(goals), 0)::BIGINT AS goals,
           coalesce(sum(assists), 0)::BIGINT AS assists, coalesce(sum(yellow_cards), 0)::BIGINT AS yellow_cards,
           coalesce(sum(if(red_cards > 1, 1, red_cards)), 0)::BIGINT AS red_cards,
           coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played
    FROM player_stats JOIN fixtures USING (match_id)
    WHERE player_id IS NOT NULL AND match_date IS NOT NULL
    GROUP BY player_id, season
)
