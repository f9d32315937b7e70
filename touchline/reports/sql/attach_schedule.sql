-- uses: roster_player_form, venue_schedule_strength
SELECT league, team, f.* EXCLUDE (league, team), sum_of_defence_against, attacking_rating
FROM roster_player_form f JOIN venue_schedule_strength USING (league, team)
