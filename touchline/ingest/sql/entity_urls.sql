-- uses: distinct_teams, player_shortlist
SELECT league, 'team' AS kind, team AS entity,
    'https://stats.example/team/' || replace(team, ' ', '%20') || '/24' AS url
FROM distinct_teams
UNION ALL
SELECT league, 'player', player_id, 'https://stats.example/player/' || player_id
FROM player_shortlist
