-- uses: team_form
SELECT league, team, xg, xga, xpts, attack_home, attack_away, defence_home, defence_away,
    matches_home, matches_away
FROM team_form
