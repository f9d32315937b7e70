-- uses: season_totals
SELECT league, player_id, xg, xa, xg + xa AS xtotal FROM season_totals
