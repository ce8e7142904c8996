WITH cells AS (
    -- Joining each table to one row keeps the columns of an empty table in the result.
    SELECT 'Teams' AS table_name, *
    FROM (SELECT t.* FROM (VALUES (1)) LEFT JOIN (
              SELECT true AS is_row, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM teams) t ON true)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'Players' AS table_name, *
    FROM (SELECT t.* FROM (VALUES (1)) LEFT JOIN (
              SELECT true AS is_row, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM players) t ON true)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'Matches' AS table_name, *
    FROM (SELECT t.* FROM (VALUES (1)) LEFT JOIN (
              SELECT true AS is_row, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM team_matches) t ON true)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'PlayerStats' AS table_name, *
    FROM (SELECT t.* FROM (VALUES (1)) LEFT JOIN (
              SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM player_stats) t ON true)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'PlayerTransfers' AS table_name, *
    FROM (SELECT t.* FROM (VALUES (1)) LEFT JOIN (
              SELECT true AS is_row, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM player_transfers) t ON true)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
),
described AS (
    SELECT table_name, column_name, is_row,
           CASE WHEN NOT (column_name = 'market_value' AND cell LIKE '%nan') THEN cell END AS filled,
           CASE WHEN column_name IN ('team_name', 'country', 'city', 'stadium', 'manager', 'player_name', 'referee',
                                     'contract_until', 'nationality', 'field_position', 'notes') THEN cell END AS words
    FROM cells
)
SELECT table_name, column_name, count(is_row) AS total_rows, count(is_row) - count(filled) AS missing_rows,
       count(*) FILTER (trim(words, ' ') = '') AS blank_rows, count(DISTINCT filled) AS distinct_values,
       max(length(words))::INT AS max_length
FROM described
GROUP BY ALL
