SELECT match_id,
       CASE WHEN match_id IS NULL THEN 'rejected' WHEN match_id IN (SELECT match_id FROM team_matches) THEN 'released'
            ELSE 'waiting' END AS status,
       count(*) AS stat_rows, coalesce(sum(goals), 0)::BIGINT AS goals
FROM player_stats
GROUP BY match_id
