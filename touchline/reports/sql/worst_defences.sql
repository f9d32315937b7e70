-- uses: team_form
SELECT *,
    row_number() OVER (
        PARTITION BY league ORDER BY round(defending_rating, 9) DESC NULLS LAST, team
    )::INT AS place
FROM team_form
