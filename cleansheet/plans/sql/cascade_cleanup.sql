SELECT * FROM cascade_counts
