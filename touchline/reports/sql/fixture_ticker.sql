-- uses: unplayed_fixtures, match_timestamps, team_form, as_of
SELECT f.league, f.team, f.fixture_seq,
    row_number() OVER (
        PARTITION BY f.league, f.team ORDER BY f.kickoff NULLS LAST, f.fixture_seq
    )::INT AS fixture_no,
    if(side = 'a', 'Away', 'Home') AS venue, opponent, kickoff_at,
    kickoff_at <= (FROM as_of) AS overdue, o.team IS NOT NULL AS opponent_known,
    o.defending_rating AS opponent_defending_rating,
    o.attacking_rating AS opponent_attacking_rating
FROM unplayed_fixtures f
JOIN match_timestamps USING (league, team, fixture_seq)
LEFT JOIN team_form o ON o.league = f.league AND o.team = f.opponent
