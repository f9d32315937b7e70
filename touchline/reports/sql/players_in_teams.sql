-- uses: player_form, easiest_schedules
SELECT league, team, * EXCLUDE (league, team)
FROM player_form SEMI JOIN easiest_schedules USING (league, team)
