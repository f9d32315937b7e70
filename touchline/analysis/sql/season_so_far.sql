-- Each player's season totals on the Monday.
-- uses: log_then
SELECT league, player_id, count(*) AS games, coalesce(sum(xg), 0) AS xg, coalesce(sum(xa), 0) AS xa
FROM log_then
WHERE match_date >= '2024-06-01'
GROUP BY league, player_id
