WITH credited AS (
    SELECT s.*, f.match_date, coalesce(
               (SELECT last(to_team_id ORDER BY transfer_date, transfer_id) FROM moves m
                WHERE m.player_id = s.player_id AND m.transfer_date <= f.match_date),
               (SELECT first(from_team_id ORDER BY transfer_date, transfer_id) FROM moves m
                WHERE m.player_id = s.player_id AND m.transfer_date IS NOT NULL),
               p.team_id) AS team_id
    FROM player_stats s JOIN fixtures f USING (match_id) JOIN known_players p USING (player_id)
    WHERE f.match_date IS NOT NULL
)
SELECT player_id, team_id, count(DISTINCT match_id) AS appearances, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(assists), 0)::BIGINT AS assists, coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played,
       min(match_date) AS first_match, max(match_date) AS last_match
FROM credited
GROUP BY player_id, team_id
