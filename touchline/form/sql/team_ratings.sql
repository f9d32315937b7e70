-- uses: team_form
SELECT league, team, defending_rating, attacking_rating FROM team_form
