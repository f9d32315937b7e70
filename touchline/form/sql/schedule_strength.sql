-- uses: opponent_totals
SELECT * EXCLUDE (unknown_names) FROM opponent_totals WHERE len(unknown_names) = 0
