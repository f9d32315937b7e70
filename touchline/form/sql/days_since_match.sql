-- uses: player_form
SELECT league, player_id, latest_match, days_since_last_match FROM player_form
