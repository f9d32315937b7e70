-- uses: played_matches
SELECT CASE grouping(league, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'league' ELSE 'all' END
        AS grain,
    league, month_start, count(*) AS matches,
    avg(xgoals_home) AS avg_home_xg, avg(xgoals_away) AS avg_away_xg,
    avg_home_xg / nullif(avg_away_xg, 0) AS home_ratio,
    avg((winner = 'h')::DOUBLE) AS home_win_share
FROM (SELECT *, date_trunc('month', kickoff_at)::DATE AS month_start FROM played_matches)
GROUP BY ROLLUP (league, month_start)
HAVING count(*) > 0
