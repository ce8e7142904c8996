WITH numbered AS (
    SELECT *, CASE WHEN scored > conceded THEN 'W' WHEN scored = conceded THEN 'D' ELSE 'L' END AS letter,
           row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS n
    FROM team_results WHERE match_date IS NOT NULL
),
runs AS (
    SELECT team_id, count(*) AS run_length, min(match_date) AS run_start, max(match_date) AS run_end
    FROM (SELECT *, n - row_number() OVER (PARTITION BY team_id ORDER BY n) AS run FROM numbered WHERE letter <> 'L')
    GROUP BY team_id, run
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY run_length DESC, run) = 1
)
SELECT team_id, coalesce(run_length, 0) AS longest_run, run_start, run_end,
       max(n) - coalesce(max(n) FILTER (letter = 'L'), 0) AS current_run,
       right(string_agg(letter, '' ORDER BY n), 5) AS recent_form
FROM numbered LEFT JOIN runs USING (team_id)
GROUP BY ALL
