-- Each player's season totals, once each.
SELECT DISTINCT league, * EXCLUDE (league) FROM season_players
