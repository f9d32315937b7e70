-- uses: as_of
SELECT DISTINCT league, team, * EXCLUDE (league, team), (FROM as_of) AS updated_at
FROM team_rosters
