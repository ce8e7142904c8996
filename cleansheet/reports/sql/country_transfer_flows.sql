SELECT from_country, to_country, count(*) AS transfer_count, count(DISTINCT player_id) AS player_count,
       coalesce(sum(transfer_fee), 0)::DECIMAL(24, 2) AS total_fees,
       quantile_disc(transfer_fee, 0.5) FILTER (transfer_fee > 0) AS median_paid_fee,
       transfer_count / sum(transfer_count) OVER (PARTITION BY from_country) AS share_of_departures
FROM known_moves
WHERE from_country IS NOT NULL AND to_country IS NOT NULL
GROUP BY from_country, to_country
