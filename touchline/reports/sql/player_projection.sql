-- uses: player_form, schedule_strength, team_form
SELECT league, player_id, player_name, team, len(opponents)::INT AS fixtures,
    xtotal / len(date_played) AS xtotal_per_match,
    xtotal_per_match * overall_opponent_defending_rating / nullif(average, 0) AS projected_xtotal,
    row_number() OVER (
        PARTITION BY league ORDER BY round(projected_xtotal, 9) DESC NULLS LAST, player_id
    )::INT AS place
FROM player_form
JOIN schedule_strength USING (league, team)
JOIN (SELECT league, avg(defending_rating) AS average FROM team_form GROUP BY league) USING (league)
