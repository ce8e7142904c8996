SELECT transfer_id, * EXCLUDE (transfer_id) FROM first_transfers WHERE (from_team_id = to_team_id) IS NOT TRUE
