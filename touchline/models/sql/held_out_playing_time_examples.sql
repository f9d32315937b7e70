-- The rows that playing_time_model scores, without its forecast.
-- uses: match_log
SELECT player_id, match_seq, minutes_played >= 60 AS played_60
FROM match_log
WHERE minutes_played IS NOT NULL
QUALIFY rank() OVER (PARTITION BY player_id ORDER BY match_date) > 3 AND match_date >= '2024-12-15'
