-- uses: roster_shortlist, recent_player_matches
SELECT s.league, s.player_name, s.team, 5::BIGINT AS number_of_matches, m.*,
    if(h_team = team, a_team, h_team) AS team_played_against
FROM roster_shortlist s JOIN recent_player_matches m ON m.player_id = s.player_id
QUALIFY row_number() OVER (PARTITION BY s.league, s.team, s.player_id ORDER BY match_seq) <= 5
