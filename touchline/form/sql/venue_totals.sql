-- uses: venue_ratings
SELECT league, team,
    list(opponent ORDER BY fixture_seq) AS teams_against,
    list(venue ORDER BY fixture_seq) AS home_or_away,
    list(kickoff ORDER BY fixture_seq) AS kickoffs,
    if(count(defence_of_team_against) = count(*), sum(defence_of_team_against), NULL)
        AS sum_of_defence_against,
    if(count(attack_of_team_against) = count(*), sum(attack_of_team_against), NULL)
        AS sum_of_attack_against,
    if(count(defending_rating) = count(*), sum(defending_rating), NULL) AS defending_rating,
    if(count(attacking_rating) = count(*), sum(attacking_rating), NULL) AS attacking_rating,
    list_concat(
        if(bool_and(team_known), [], [team]),
        list(DISTINCT opponent ORDER BY opponent NULLS FIRST)
            FILTER (NOT opponent_known AND opponent IS DISTINCT FROM team)
    ) AS unknown_names
FROM venue_ratings
GROUP BY league, team
