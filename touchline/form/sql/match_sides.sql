-- Every played match as each of its two teams saw it.
-- uses: played_matches
SELECT *, home_team AS team, away_team AS opponent, xgoals_home AS xg_for, xgoals_away AS xg_against
FROM played_matches
UNION ALL
SELECT *, away_team, home_team, xgoals_away, xgoals_home FROM played_matches
