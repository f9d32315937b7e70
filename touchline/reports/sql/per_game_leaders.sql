-- uses: per_game_rates
SELECT league, player_id,
    row_number() OVER (PARTITION BY league ORDER BY round(xtotal_per_game, 9) DESC, player_id)::INT
        AS place,
    * EXCLUDE (league, player_id)
FROM per_game_rates
WHERE games > 3
QUALIFY place <= 30
