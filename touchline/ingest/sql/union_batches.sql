SELECT league, * EXCLUDE (league) FROM team_match_data
UNION ALL BY NAME
SELECT * FROM fixture_updates
