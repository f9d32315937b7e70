-- The rates per 90 minutes by which regulars are compared and clustered.
-- uses: season_totals
SELECT league, player_id,
    90 * xg / minutes_played AS xg, 90 * xa / minutes_played AS xa,
    90 * shots / minutes_played AS shots, 90 * key_passes / minutes_played AS key_passes,
    90 * xg_chain / minutes_played AS xg_chain
FROM season_totals
WHERE minutes_played >= 450
