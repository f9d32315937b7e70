-- uses: player_attacking_rating
SELECT *
FROM player_attacking_rating
ORDER BY round(attacking_rating, 9) DESC, league, player_id
LIMIT 25
