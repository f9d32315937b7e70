-- uses: next_fixtures, team_form
SELECT f.league, opponent, f.* EXCLUDE (league, opponent), o.team IS NOT NULL AS opponent_known,
    o.defending_rating AS opponent_defending_rating,
    o.attacking_rating AS opponent_attacking_rating
FROM next_fixtures f LEFT JOIN team_form o ON o.league = f.league AND o.team = f.opponent
