SELECT league, * EXCLUDE (league) FROM season_players WHERE games > 3
