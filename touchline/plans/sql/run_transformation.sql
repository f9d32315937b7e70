-- uses: team_form, schedule_strength, player_form
SELECT table_name, league, count(*) AS row_count, count(*) - count(score) AS null_scores,
    sum(score) AS score_sum
FROM (
    SELECT 'team_form' AS table_name, league, defending_rating AS score FROM team_form
    UNION ALL
    SELECT 'team_future_opponents_ratings', league, overall_opponent_defending_rating
    FROM schedule_strength
    UNION ALL
    SELECT 'player_form', league, xtotal FROM player_form
)
GROUP BY table_name, league
