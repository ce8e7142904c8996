WITH banded AS (
    SELECT c.*, country_key, 2025 - year(date_of_birth) AS age,
           CASE WHEN age < 25 THEN 'under_25' WHEN age <= 30 THEN '25_to_30' WHEN age > 30 THEN 'over_30'
                ELSE 'unknown' END AS age_band
    FROM careers c JOIN known_teams USING (team_id)
)
SELECT CASE grouping(country_key, age_band) WHEN 0 THEN 'band' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
       country_key AS country, age_band, count(*) AS player_count, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played,
       count(*) FILTER (most_goals >= 3) AS hat_trick_players
FROM banded
GROUP BY ROLLUP (country_key, age_band)
