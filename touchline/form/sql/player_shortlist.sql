-- uses: regular_players
SELECT league, player_id, player_name, team_title AS team, games
FROM regular_players
WHERE (xg + xa) / games > 0.2
