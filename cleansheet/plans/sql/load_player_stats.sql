SELECT * FROM clean_stats
