-- uses: fixture_list
SELECT league, team, fixture_seq,
    if(home_team = team, 'Home', 'Away') AS venue,
    if(home_team = team, away_team, home_team) AS opponent
FROM fixture_list
