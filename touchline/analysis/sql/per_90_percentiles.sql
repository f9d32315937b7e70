-- uses: season_totals
SELECT league, player_id, split_part(positions, ' ', 1) AS player_role,
    90 * (xg + xa) / minutes_played AS xtotal_per_90,
    cume_dist() OVER (PARTITION BY league, player_role ORDER BY round(xtotal_per_90, 9))
        AS league_percentile,
    cume_dist() OVER (PARTITION BY player_role ORDER BY round(xtotal_per_90, 9))
        AS world_percentile
FROM season_totals
WHERE minutes_played >= 450 AND positions IS NOT NULL
