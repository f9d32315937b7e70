-- uses: roster_player_form
SELECT * FROM roster_player_form WHERE days_since_last_match < 15
