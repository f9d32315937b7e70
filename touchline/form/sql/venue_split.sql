-- uses: team_history
SELECT league, team, match_seq, h_a, xg, xga, xpts,
    if(h_a = 'h', xg, 0) AS attack_home, if(h_a = 'a', xg, 0) AS attack_away,
    if(h_a = 'h', xga, 0) AS defence_home, if(h_a = 'a', xga, 0) AS defence_away,
    if(h_a = 'h', 1, 0) AS matches_home, if(h_a = 'a', 1, 0) AS matches_away
FROM team_history
