-- Each player's logged matches, once each.
SELECT DISTINCT * FROM player_matches
