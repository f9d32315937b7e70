-- uses: player_form
SELECT league, player_id, date_played FROM player_form
