SELECT * FROM clean_players WHERE NOT EXISTS (FROM blocking_players)
