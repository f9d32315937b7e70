-- uses: player_form
SELECT *,
    row_number() OVER (
        PARTITION BY league ORDER BY round(xtotal, 9) DESC NULLS FIRST, player_id
    )::INT AS place
FROM player_form
