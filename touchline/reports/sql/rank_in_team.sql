-- uses: player_form
SELECT league, player_id, player_name, team, xtotal,
    row_number() OVER (
        PARTITION BY league, team ORDER BY round(xtotal, 9) DESC NULLS FIRST, player_id
    )::INT AS row_num
FROM player_form
