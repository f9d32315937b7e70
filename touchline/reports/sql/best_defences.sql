-- uses: worst_defences
SELECT * EXCLUDE (place),
    row_number() OVER (
        PARTITION BY league ORDER BY round(defending_rating, 9) NULLS LAST, team
    )::INT AS place,
    worst_defences.place AS worst_place
FROM worst_defences
