-- uses: attach_opponents, easiest_schedules
SELECT league, player_id,
    row_number() OVER (
        PARTITION BY league ORDER BY round(xtotal, 9) DESC NULLS FIRST, player_id
    )::INT AS place,
    * EXCLUDE (league, player_id)
FROM attach_opponents SEMI JOIN easiest_schedules USING (league, team)
