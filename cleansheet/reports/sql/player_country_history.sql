WITH homes AS (
    SELECT player_id, country_key AS country, 1 AS plays_there FROM known_players JOIN known_teams USING (team_id)
),
visits AS (
    SELECT player_id, to_country AS country, count(*) AS arrivals,
           min(transfer_date) AS first_joined, max(transfer_date) AS last_joined
    FROM known_moves SEMI JOIN known_players USING (player_id)
    GROUP BY ALL
)
SELECT player_id, country, coalesce(plays_there, 0) AS plays_there, coalesce(arrivals, 0) AS arrivals,
       first_joined, last_joined
FROM homes FULL JOIN visits USING (player_id, country)
WHERE country IS NOT NULL
