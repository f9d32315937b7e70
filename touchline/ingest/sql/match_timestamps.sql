-- uses: fixture_list
SELECT league, team, fixture_seq, kickoff,
    if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = kickoff AND year(parsed) > 0, parsed, NULL)
        AS kickoff_at
FROM (SELECT *, try_strptime(kickoff, '%Y-%m-%d %H:%M:%S') AS parsed FROM fixture_list)
