-- uses: player_shortlist, recent_player_matches
SELECT s.league, s.player_id, match_seq, s.player_name, s.team, 6::BIGINT AS number_of_matches,
    m.* EXCLUDE (player_id, match_seq),
    if(h_team IS NOT DISTINCT FROM team, a_team, h_team) AS team_played_against
FROM player_shortlist s JOIN recent_player_matches m ON m.player_id = s.player_id
