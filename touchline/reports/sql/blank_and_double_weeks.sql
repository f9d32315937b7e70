-- uses: fixture_list, unplayed_fixtures, match_timestamps, as_of
WITH coming AS (
    SELECT league, team, fixture_seq, date_trunc('week', kickoff_at)::DATE AS week_start
    FROM unplayed_fixtures JOIN match_timestamps USING (league, team, fixture_seq)
    WHERE kickoff_at > (FROM as_of)
)
SELECT league, team, week_start, count(fixture_seq) AS fixtures,
    if(fixtures = 0, 'blank', 'double') AS week_kind
FROM (SELECT DISTINCT league, team FROM fixture_list)
JOIN (SELECT DISTINCT league, week_start FROM coming) USING (league)
LEFT JOIN coming USING (league, team, week_start)
GROUP BY league, team, week_start
HAVING fixtures <> 1
