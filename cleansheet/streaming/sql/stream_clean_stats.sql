SELECT CASE WHEN player_ok AND match_ok THEN 'loaded' WHEN match_ok THEN 'invalid_player'
            WHEN player_ok THEN 'invalid_match' ELSE 'invalid_both' END AS outcome,
       count(*) AS stat_rows, count(*) FILTER (was_capped) AS repaired_rows,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(red_cards), 0)::BIGINT AS red_cards
FROM checked_stats
GROUP BY outcome
