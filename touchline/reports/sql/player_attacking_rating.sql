-- uses: season_totals
SELECT league, player_id, player_name, positions, team_title, games, minutes_played,
    1.2 * xg + xa AS attacking_rating, xg, xa, goals, assists
FROM season_totals
