-- uses: match_log
WITH seasons AS (
    SELECT player_id, year(match_date::DATE - INTERVAL 5 MONTH)::INT AS season, count(*) AS matches,
        sum(goals) AS goals, sum(xg) AS xg, sum(goals) / nullif(sum(xg), 0) AS finishing
    FROM match_log
    WHERE goals IS NOT NULL AND xg IS NOT NULL
    GROUP BY player_id, season
)
SELECT *, sum(goals) OVER career / nullif(sum(xg) OVER career, 0) AS career_finishing,
    if(lag(season) OVER career = season - 1, lag(finishing) OVER career, NULL) AS previous_finishing
FROM seasons
WINDOW career AS (PARTITION BY player_id ORDER BY season)
