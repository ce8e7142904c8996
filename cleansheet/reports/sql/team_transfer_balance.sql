WITH bookings AS (
    SELECT to_team_id AS team_id, 'in' AS way, transfer_date, transfer_fee FROM known_moves
    UNION ALL SELECT from_team_id, 'out', transfer_date, transfer_fee FROM known_moves
)
SELECT team_id, year(transfer_date)::INT AS transfer_year, count(*) FILTER (way = 'in') AS arrivals,
       count(*) FILTER (way = 'out') AS departures, count(*) - count(transfer_fee) AS undisclosed,
       coalesce(sum(transfer_fee) FILTER (way = 'in'), 0)::DECIMAL(24, 2) AS spent,
       coalesce(sum(transfer_fee) FILTER (way = 'out'), 0)::DECIMAL(24, 2) AS received,
       sum(spent - received) OVER (PARTITION BY team_id ORDER BY transfer_year)::DECIMAL(24, 2) AS net_spend_to_date
FROM bookings
WHERE transfer_date IS NOT NULL
GROUP BY team_id, transfer_year
