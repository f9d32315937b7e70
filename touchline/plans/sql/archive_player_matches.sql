-- uses: match_log
SELECT year(match_date::DATE - INTERVAL 5 MONTH)::INT AS season, league, count(*) AS row_count,
    count(DISTINCT player_id) AS players, min(match_date)::DATE AS first_match,
    max(match_date)::DATE AS last_match, coalesce(sum(xg), 0) AS xg
FROM match_log
GROUP BY season, league
