-- uses: fixture_list
SELECT league, team, fixture_seq, if(side = 'a', home_team, away_team) AS opponent
FROM fixture_list
