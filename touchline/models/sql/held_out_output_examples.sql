-- The rows that player_output_forecast scores, without its forecast.
-- uses: match_log
WITH entries AS (
    SELECT *, xg + xa AS actual FROM match_log WHERE actual IS NOT NULL
)
SELECT e.player_id, e.match_seq, e.actual,
    list_avg(list(p.actual ORDER BY p.match_date DESC, p.match_seq)[:6]) AS baseline
FROM entries e JOIN entries p ON p.player_id = e.player_id AND p.match_date < e.match_date
WHERE e.match_date >= '2024-12-15'
GROUP BY e.player_id, e.match_seq, e.actual
HAVING count(*) >= 6
