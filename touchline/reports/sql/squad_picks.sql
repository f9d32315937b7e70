-- uses: pick_per_team, weakest_defences_ahead
SELECT league, team, player_id,
    row_number() OVER (
        PARTITION BY league ORDER BY round(xtotal, 9) DESC NULLS LAST, player_id, team
    )::INT AS place,
    player_name, xtotal, xg, xa, goals, assists, sum_of_defence_against, attacking_rating,
    oldest_match, latest_match, avg_minutes_played
FROM pick_per_team JOIN weakest_defences_ahead USING (league, team)
