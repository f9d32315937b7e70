SELECT DISTINCT league, player_id, player_name, team_title AS team FROM season_players
