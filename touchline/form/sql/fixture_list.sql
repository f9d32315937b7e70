-- Each team's fixtures, once each.
SELECT DISTINCT * FROM team_match_data
