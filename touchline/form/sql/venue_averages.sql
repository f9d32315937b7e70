-- uses: team_form
SELECT league, team, avg_home_att, avg_away_att, avg_home_def, avg_away_def FROM team_form
