-- uses: recently_active
SELECT *
FROM recently_active
QUALIFY count(*) OVER (PARTITION BY league, team) - 3 < row_number() OVER (
    PARTITION BY league, team ORDER BY round(xtotal, 9) DESC NULLS LAST, player_id
)
