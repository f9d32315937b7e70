-- uses: season_totals
SELECT league, player_id, player_name, games, minutes_played, goals, assists, xg, xa,
    xg + xa AS xtotal,
    (xg + xa) / nullif(games, 0) AS xtotal_per_game,
    xg_chain / nullif(games, 0) AS xg_chain_per_game
FROM season_totals
