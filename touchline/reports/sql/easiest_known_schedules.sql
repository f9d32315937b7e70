-- uses: schedule_strength
SELECT *,
    row_number() OVER (
        PARTITION BY league
        ORDER BY round(overall_opponent_defending_rating, 9) DESC NULLS LAST, team
    )::INT AS place
FROM schedule_strength
QUALIFY place <= 6
