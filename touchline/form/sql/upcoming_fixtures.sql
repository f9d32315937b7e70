-- uses: fixture_list, fixture_venue, match_timestamps, as_of
SELECT league, team, fixture_seq, f.kickoff, venue, opponent
FROM fixture_list f
JOIN fixture_venue USING (league, team, fixture_seq)
JOIN match_timestamps USING (league, team, fixture_seq)
WHERE is_result IS NOT true AND kickoff_at > (FROM as_of)
