-- uses: match_log
SELECT * EXCLUDE (league)
FROM match_log
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_seq) <= 6
