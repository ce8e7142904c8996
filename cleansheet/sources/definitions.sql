-- Common table expressions that the DuckDB statements share. Each may use those above it.

typed_players AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(trim(contract_until, ' '),
                                           '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                         AND trim(contract_until, ' ') NOT LIKE '0000%'
                    THEN try_cast(trim(contract_until, ' ') AS TIMESTAMP)
                    WHEN regexp_full_match(trim(contract_until, ' '), '\d\d/\d\d/\d{4}')
                         AND trim(contract_until, ' ') NOT LIKE '%0000'
                    THEN try_strptime(trim(contract_until, ' '), '%m/%d/%Y')
               END AS contract_until,
               CASE WHEN NOT isnan(market_value) THEN market_value END AS market_value),
           coalesce(trim(contract_until, ' '), '') <> '' AS has_contract_text
    FROM players
),

-- The first row of each id, where the null ids form one id.
first_teams AS (
    SELECT * FROM teams QUALIFY row_no = min(row_no) OVER (PARTITION BY team_id)
),
first_players AS (
    SELECT * FROM typed_players QUALIFY row_no = min(row_no) OVER (PARTITION BY player_id)
),
first_matches AS (
    SELECT * FROM team_matches QUALIFY row_no = min(row_no) OVER (PARTITION BY match_id)
),
first_transfers AS (
    SELECT * FROM player_transfers QUALIFY row_no = min(row_no) OVER (PARTITION BY transfer_id)
),
blocking_players AS (
    SELECT * FROM first_players WHERE has_contract_text AND contract_until IS NULL
),

-- The tables after their own rules, with the outcome of each reference.
checked_players AS (
    SELECT *, EXISTS (FROM first_teams t WHERE t.team_id IS NOT DISTINCT FROM p.team_id) AS team_ok
    FROM first_players p
),
checked_matches AS (
    SELECT *,
           EXISTS (FROM first_teams t WHERE t.team_id IS NOT DISTINCT FROM m.home_team_id) AS home_ok,
           EXISTS (FROM first_teams t WHERE t.team_id IS NOT DISTINCT FROM m.away_team_id) AS away_ok
    FROM first_matches m
    WHERE (home_team_id = away_team_id) IS NOT TRUE
),
checked_stats AS (
    SELECT * REPLACE (CASE WHEN red_cards > 1 THEN 1 ELSE red_cards END AS red_cards),
           coalesce(s.red_cards > 1, false) AS was_capped,
           EXISTS (FROM first_players p WHERE p.player_id IS NOT DISTINCT FROM s.player_id) AS player_ok,
           EXISTS (FROM checked_matches m WHERE m.match_id IS NOT DISTINCT FROM s.match_id) AS match_ok
    FROM player_stats s
),
checked_transfers AS (
    SELECT *,
           EXISTS (FROM first_players p WHERE p.player_id IS NOT DISTINCT FROM x.player_id) AS player_ok,
           EXISTS (FROM first_teams t WHERE t.team_id IS NOT DISTINCT FROM x.from_team_id) AS from_ok,
           EXISTS (FROM first_teams t WHERE t.team_id IS NOT DISTINCT FROM x.to_team_id) AS to_ok
    FROM first_transfers x
    WHERE (from_team_id = to_team_id) IS NOT TRUE
),

-- What a load stores.
clean_players AS (
    SELECT * EXCLUDE (row_no, has_contract_text, team_ok) FROM checked_players WHERE team_ok
),
clean_matches AS (
    SELECT * EXCLUDE (row_no, home_ok, away_ok) FROM checked_matches WHERE home_ok AND away_ok
),
clean_stats AS (
    SELECT * EXCLUDE (was_capped, player_ok, match_ok) FROM checked_stats WHERE player_ok AND match_ok
),
clean_transfers AS (
    SELECT * EXCLUDE (row_no, player_ok, from_ok, to_ok) FROM checked_transfers WHERE player_ok AND from_ok AND to_ok
),
stage_counts AS (
    SELECT *
    FROM (VALUES
        ('Teams', 1, (SELECT count(*) FROM teams),
         (SELECT count(*) FROM first_teams), (SELECT count(*) FROM first_teams)),
        ('Players', 2, (SELECT count(*) FROM players),
         (SELECT count(*) FROM checked_players), (SELECT count(*) FROM clean_players)),
        ('Matches', 3, (SELECT count(*) FROM team_matches),
         (SELECT count(*) FROM checked_matches), (SELECT count(*) FROM clean_matches)),
        ('PlayerStats', 4, (SELECT count(*) FROM player_stats),
         (SELECT count(*) FROM checked_stats), (SELECT count(*) FROM clean_stats)),
        ('PlayerTransfers', 5, (SELECT count(*) FROM player_transfers),
         (SELECT count(*) FROM checked_transfers), (SELECT count(*) FROM clean_transfers))
    ) AS counts (table_name, load_order, extracted_rows, transformed_rows, expected_rows)
),
cascade_counts AS (
    SELECT table_name, transformed_rows, expected_rows AS single_pass_rows,
           CASE table_name
               WHEN 'PlayerStats' THEN (
                   SELECT count(*) FROM clean_stats s
                   WHERE EXISTS (FROM clean_players p WHERE p.player_id IS NOT DISTINCT FROM s.player_id)
                     AND EXISTS (FROM clean_matches m WHERE m.match_id IS NOT DISTINCT FROM s.match_id))
               WHEN 'PlayerTransfers' THEN (
                   SELECT count(*) FROM clean_transfers x
                   WHERE EXISTS (FROM clean_players p WHERE p.player_id IS NOT DISTINCT FROM x.player_id))
               ELSE expected_rows
           END AS cascade_rows
    FROM stage_counts
),
run_findings AS (
    SELECT rule_order, table_name, error_type, affected_rows || words AS error_description, affected_rows
    FROM (VALUES
        (1, 'Teams', 'Missing Data', ' teams with missing name/country',
         (SELECT count(*) FROM first_teams WHERE team_name IS NULL OR country IS NULL)),
        (2, 'Players', 'Expired Contracts', ' players with expired contracts',
         (SELECT count(*) FROM first_players WHERE contract_until < TIMESTAMP '2025-06-15 12:00:00')),
        (3, 'PlayerStats', 'Invalid Red Cards', ' records with >1 red card',
         (SELECT count(*) FROM player_stats WHERE red_cards > 1)),
        (4, 'Matches', 'Same Team Match', ' matches where team plays itself',
         (SELECT count(*) FROM first_matches WHERE home_team_id = away_team_id)),
        (5, 'PlayerTransfers', 'Same Team Transfer', ' transfers to same team',
         (SELECT count(*) FROM first_transfers WHERE from_team_id = to_team_id)),
        (6, 'PlayerStats', 'Invalid Foreign Key', ' records with invalid PlayerID/MatchID removed',
         (SELECT count(*) FROM checked_stats WHERE NOT (player_ok AND match_ok))),
        (7, 'PlayerTransfers', 'Invalid Foreign Key', ' records with invalid PlayerID/TeamID removed',
         (SELECT count(*) FROM checked_transfers WHERE NOT (player_ok AND from_ok AND to_ok))),
        (8, 'Players', 'Invalid Foreign Key', ' records with invalid TeamID removed',
         (SELECT count(*) FROM checked_players WHERE NOT team_ok)),
        (9, 'Matches', 'Invalid Foreign Key', ' records with invalid TeamID removed',
         (SELECT count(*) FROM checked_matches WHERE NOT (home_ok AND away_ok)))
    ) AS rules (rule_order, table_name, error_type, words, affected_rows)
    WHERE affected_rows > 0
),

-- What reports work from: the first row of each non-null id.
known_teams AS (
    SELECT *, lower(rtrim(country, ' ')) AS country_key FROM first_teams WHERE team_id IS NOT NULL
),
known_players AS (
    SELECT * FROM first_players WHERE player_id IS NOT NULL
),
known_matches AS (
    SELECT *, (year(match_date) - (month(match_date) < 7)::INT)::INT AS season
    FROM first_matches
    WHERE match_id IS NOT NULL
),
fixtures AS (
    SELECT * FROM known_matches WHERE home_team_id <> away_team_id
),
team_results AS (
    SELECT match_id, match_date, season, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM fixtures WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT match_id, match_date, season, away_team_id, home_team_id, away_score, home_score
    FROM fixtures WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
moves AS (
    SELECT * FROM first_transfers WHERE transfer_id IS NOT NULL AND from_team_id <> to_team_id
),
known_moves AS (
    SELECT m.*, origin.country_key AS from_country, destination.country_key AS to_country
    FROM moves m
    JOIN known_teams origin ON origin.team_id = m.from_team_id
    JOIN known_teams destination ON destination.team_id = m.to_team_id
),
careers AS (
    SELECT p.*, coalesce(s.goals, 0)::BIGINT AS goals, coalesce(s.assists, 0)::BIGINT AS assists,
           coalesce(s.yellow_cards, 0)::BIGINT AS yellow_cards,
           coalesce(s.minutes_played, 0)::BIGINT AS minutes_played, s.most_goals
    FROM known_players p
    LEFT JOIN (
        SELECT player_id, sum(goals) AS goals, sum(assists) AS assists, sum(yellow_cards) AS yellow_cards,
               sum(minutes_played) AS minutes_played, max(goals) AS most_goals
        FROM player_stats GROUP BY player_id
    ) s USING (player_id)
)
