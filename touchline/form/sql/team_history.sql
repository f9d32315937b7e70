-- Each team's played matches, once each.
SELECT DISTINCT * FROM team_past_matches
