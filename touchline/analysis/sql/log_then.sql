-- The match logs before the Monday, renumbered by date.
-- uses: replayed_monday
SELECT * REPLACE (
    row_number() OVER (PARTITION BY player_id ORDER BY match_date DESC, match_seq) AS match_seq
)
FROM (SELECT DISTINCT * FROM player_matches WHERE match_date::DATE < (FROM replayed_monday))
