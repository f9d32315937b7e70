-- uses: team_history, fixture_list, cast_metrics
WITH sources AS (
    SELECT league, team, 1 AS history_matches, scored AS history_scored, missed AS history_missed
    FROM team_history
    UNION ALL BY NAME
    SELECT league, team, if(is_result, 1, 0) AS fixture_matches,
        if(is_result, if(side = 'a', s.goals_away, s.goals_home), 0) AS fixture_scored,
        if(is_result, if(side = 'a', s.goals_home, s.goals_away), 0) AS fixture_missed
    FROM fixture_list JOIN cast_metrics s USING (league, team, fixture_seq)
)
SELECT *,
    history_matches = fixture_matches AND history_scored = fixture_scored
        AND history_missed = fixture_missed AS agrees
FROM (
    SELECT league, team, coalesce(sum(COLUMNS(* EXCLUDE (league, team))), 0)::BIGINT
    FROM sources
    GROUP BY league, team
)
