-- Every fixture with the day of its kickoff, if that is valid.
SELECT DISTINCT * EXCLUDE (parsed),
    if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = kickoff, parsed::DATE, NULL) AS day
FROM (SELECT *, try_strptime(kickoff, '%Y-%m-%d %H:%M:%S') AS parsed FROM team_match_data)
