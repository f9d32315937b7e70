-- uses: players_by_form
SELECT league, player_id, place, player_name, team, total_minutes_played, xtotal, xg, xa,
    key_passes, shots, goals, assists, latest_match, team_played_against
FROM players_by_form
WHERE place <= 20
