SELECT player_id, player_name, field_position, contract_until, minutes_played, goals + assists AS contributions,
       90 * contributions / minutes_played AS contributions_per_90,
       rank() OVER (PARTITION BY field_position ORDER BY goals + assists DESC) AS position_rank
FROM careers
WHERE minutes_played > 300
QUALIFY 2025 - year(date_of_birth) BETWEEN 25 AND 30
    AND contract_until >= TIMESTAMP '2025-06-15 12:00:00' AND contract_until < TIMESTAMP '2026-06-15 12:00:00'
