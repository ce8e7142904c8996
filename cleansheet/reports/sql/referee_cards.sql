WITH refereed AS (
    SELECT match_id, regexp_replace(trim(lower(referee), ' '), ' +', ' ', 'g') AS referee FROM fixtures
),
summed AS (
    SELECT referee, count(DISTINCT r.match_id) AS match_count, count(DISTINCT s.match_id) AS matches_with_stats,
           coalesce(sum(yellow_cards), 0)::BIGINT AS yellow_cards,
           coalesce(sum(if(red_cards > 1, 1, red_cards)), 0)::BIGINT AS red_cards
    FROM refereed r LEFT JOIN player_stats s ON s.match_id = r.match_id
    WHERE referee <> ''
    GROUP BY referee
)
SELECT *, (yellow_cards + red_cards) / nullif(matches_with_stats, 0) AS cards_per_match FROM summed
