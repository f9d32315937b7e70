-- uses: match_log
SELECT player_id, match_seq, league, match_date::DATE AS match_date,
    count(*) OVER span AS span_matches,
    if(count(minutes_played) OVER span = span_matches, sum(minutes_played) OVER span, NULL)
        AS total_minutes_played,
    if(count(xg + xa) OVER span = span_matches, sum(xg + xa) OVER span, NULL) AS xtotal,
    date_diff('day', (lead(match_date) OVER log)::DATE, match_date::DATE)::INT AS rest_days
FROM match_log
WINDOW log AS (PARTITION BY player_id ORDER BY match_seq),
    span AS (PARTITION BY player_id ORDER BY match_seq ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
