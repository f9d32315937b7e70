-- uses: played_matches
WITH RECURSIVE links AS (
    SELECT league, home_team AS team, league AS to_league, away_team AS to_team FROM played_matches
    UNION
    SELECT league, away_team, league, home_team FROM played_matches
    UNION
    SELECT a.league, a.team, b.league, b.team
    FROM team_rosters a JOIN team_rosters b USING (player_id)
), reachable AS (
    SELECT league, team, league AS to_league, team AS to_team
    FROM (SELECT league, team FROM team_match_data UNION SELECT league, team FROM team_rosters)
    UNION
    SELECT r.league, r.team, l.to_league, l.to_team
    FROM reachable r JOIN links l ON l.league = r.to_league AND l.team = r.to_team
)
SELECT league, team,
    min([to_league, to_team])[1] AS group_league, min([to_league, to_team])[2] AS group_team,
    count(*) AS group_teams, count(DISTINCT to_league) AS group_leagues
FROM reachable
GROUP BY league, team
