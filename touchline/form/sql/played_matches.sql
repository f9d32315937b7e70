-- uses: fixture_list, match_timestamps, cast_metrics
SELECT league, team AS home_team, fixture_seq, away_team, kickoff_at,
    s.goals_home, s.goals_away, s.xgoals_home, s.xgoals_away,
    CASE WHEN s.goals_home > s.goals_away THEN 'h' WHEN s.goals_home < s.goals_away THEN 'a'
        ELSE 'd' END AS winner
FROM fixture_list f
JOIN match_timestamps USING (league, team, fixture_seq)
JOIN cast_metrics s USING (league, team, fixture_seq)
WHERE side = 'h' AND is_result AND kickoff_at IS NOT NULL AND away_team <> team
    AND s.goals_home >= 0 AND s.goals_away >= 0 AND s.xgoals_home >= 0 AND s.xgoals_away >= 0
    AND EXISTS (FROM fixture_list o WHERE o.league = f.league AND o.team = f.away_team)
