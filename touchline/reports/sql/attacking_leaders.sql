-- uses: player_attacking_rating
SELECT league, player_id,
    row_number() OVER (PARTITION BY league ORDER BY round(attacking_rating, 9) DESC, player_id)::INT
        AS place,
    * EXCLUDE (league, player_id)
FROM player_attacking_rating
QUALIFY place <= 25
