-- uses: fixture_list, fixture_opponent
SELECT league, team, fixture_seq, kickoff, side, opponent
FROM fixture_list JOIN fixture_opponent USING (league, team, fixture_seq)
WHERE is_result = false
