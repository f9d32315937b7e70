-- uses: next_upcoming_fixtures, weighted_team_form
SELECT f.*, t.team IS NOT NULL AS team_known, o.team IS NOT NULL AS opponent_known,
    if(venue = 'Home', o.avg_away_def, o.avg_home_def) AS defence_of_team_against,
    if(venue = 'Home', o.avg_away_att, o.avg_home_att) AS attack_of_team_against,
    if(venue = 'Home', t.avg_home_def, t.avg_away_def) AS defending_rating,
    if(venue = 'Home', t.avg_home_att, t.avg_away_att) AS attacking_rating
FROM next_upcoming_fixtures f
LEFT JOIN weighted_team_form t ON t.league = f.league AND t.team = f.team
LEFT JOIN weighted_team_form o ON o.league = f.league AND o.team = f.opponent
