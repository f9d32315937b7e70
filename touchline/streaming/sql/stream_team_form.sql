-- uses: team_form
SELECT * FROM team_form
