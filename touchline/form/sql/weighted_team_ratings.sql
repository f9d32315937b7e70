-- uses: weighted_team_form
SELECT league, team, defending_rating, attacking_rating FROM weighted_team_form
