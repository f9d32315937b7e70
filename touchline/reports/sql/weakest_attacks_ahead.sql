-- uses: venue_schedule_strength
SELECT *,
    row_number() OVER (
        PARTITION BY league ORDER BY round(sum_of_attack_against, 9) NULLS LAST, team
    )::INT AS place,
    row_number() OVER (
        PARTITION BY league ORDER BY round(sum_of_defence_against, 9) DESC NULLS LAST, team
    )::INT AS defence_place
FROM venue_schedule_strength
