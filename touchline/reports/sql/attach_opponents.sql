-- uses: player_form, schedule_strength
SELECT league, player_id, player_name, team, total_minutes_played, xtotal, xg, xa, key_passes,
    shots, goals, assists, latest_match, opponents AS playing_against
FROM player_form JOIN schedule_strength USING (league, team)
