-- uses: season_so_far
SELECT DISTINCT s.*, player_name, team_title
FROM season_so_far s JOIN season_players USING (league, player_id)
