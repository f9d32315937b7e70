-- uses: venue_totals
SELECT * EXCLUDE (unknown_names) FROM venue_totals WHERE len(unknown_names) = 0
