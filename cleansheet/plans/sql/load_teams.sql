SELECT * EXCLUDE (row_no), team_name IS NULL OR country IS NULL AS is_incomplete FROM first_teams
