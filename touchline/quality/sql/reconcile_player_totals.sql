-- uses: season_totals, match_log
SELECT league, player_id,
    CASE WHEN games IS NULL THEN 'no_totals'
        WHEN log_games IS NULL THEN if(games > 0, 'no_log', NULL)
        WHEN games <> log_games OR goals <> log_goals OR abs(xg - log_xg) > 0.00005 THEN 'differs'
    END AS problem,
    games, goals, xg, log_games, log_goals, log_xg
FROM season_totals
FULL JOIN (
    SELECT league, player_id, count(*) AS log_games,
        coalesce(sum(goals), 0) AS log_goals, coalesce(sum(xg), 0) AS log_xg
    FROM match_log
    WHERE match_date >= '2024-06-01'
    GROUP BY league, player_id
) USING (league, player_id)
WHERE problem IS NOT NULL
