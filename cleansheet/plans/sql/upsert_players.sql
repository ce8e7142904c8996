WITH stored AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(market_value) THEN market_value END AS market_value) FROM prior_players
),
incoming AS (SELECT * EXCLUDE (row_no, has_contract_text) FROM known_players)
SELECT *, CASE WHEN player_id NOT IN (SELECT player_id FROM stored) THEN 'inserted'
               WHEN player_id IN (SELECT player_id FROM (FROM incoming INTERSECT FROM stored)) THEN 'unchanged'
               ELSE 'updated' END AS merge_action
FROM incoming
UNION ALL
SELECT *, 'retained' FROM stored ANTI JOIN incoming USING (player_id)
