WITH pool AS (
    SELECT country AS spelling FROM known_teams UNION ALL SELECT nationality FROM known_players
),
counted AS (
    SELECT spelling, count(*) AS uses, regexp_replace(trim(lower(nfc_normalize(spelling)), ' '), ' +', ' ', 'g') AS form
    FROM pool WHERE spelling IS NOT NULL GROUP BY spelling
)
SELECT spelling, uses, first_value(spelling) OVER (PARTITION BY form ORDER BY uses DESC, spelling) AS preferred,
       spelling <> preferred AS is_variant
FROM counted
