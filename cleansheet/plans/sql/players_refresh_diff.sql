WITH stored AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(market_value) THEN market_value END AS market_value) FROM prior_players
)
SELECT coalesce(o.player_id, n.player_id) AS player_id,
       CASE WHEN o.player_id IS NULL THEN 'added' WHEN n.player_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN o.player_name IS DISTINCT FROM n.player_name THEN 'player_name' END,
           CASE WHEN o.team_id IS DISTINCT FROM n.team_id THEN 'team_id' END,
           CASE WHEN o.date_of_birth IS DISTINCT FROM n.date_of_birth THEN 'date_of_birth' END,
           CASE WHEN o.contract_until IS DISTINCT FROM n.contract_until THEN 'contract_until' END,
           CASE WHEN o.nationality IS DISTINCT FROM n.nationality THEN 'nationality' END,
           CASE WHEN o.field_position IS DISTINCT FROM n.field_position THEN 'field_position' END,
           CASE WHEN o.market_value IS DISTINCT FROM n.market_value THEN 'market_value' END,
           CASE WHEN o.notes IS DISTINCT FROM n.notes THEN 'notes' END) END AS changed_columns,
       o.team_id AS old_team_id, n.team_id AS new_team_id
FROM stored o FULL JOIN (FROM clean_players WHERE player_id IS NOT NULL) n ON n.player_id = o.player_id
WHERE changed_columns IS DISTINCT FROM ''
