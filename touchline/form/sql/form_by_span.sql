-- A team's totals and averages over the 4, 6, 8 and 10 matches that end with each of its matches.
-- uses: venue_split
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY match_seq DESC) AS age
    FROM venue_split
), totals AS (
    SELECT e.league, e.team, e.match_seq, e.age, span, count(*) AS span_matches,
        if(count(m.xg) = count(*), sum(m.xg), NULL) AS xg,
        if(count(m.xga) = count(*), sum(m.xga), NULL) AS xga,
        if(count(m.xpts) = count(*), sum(m.xpts), NULL) AS xpts,
        if(count(m.attack_home) = count(*), sum(m.attack_home), NULL) AS attack_home,
        if(count(m.attack_away) = count(*), sum(m.attack_away), NULL) AS attack_away,
        if(count(m.defence_home) = count(*), sum(m.defence_home), NULL) AS defence_home,
        if(count(m.defence_away) = count(*), sum(m.defence_away), NULL) AS defence_away,
        sum(m.matches_home)::BIGINT AS matches_home,
        sum(m.matches_away)::BIGINT AS matches_away
    FROM (SELECT *, unnest([4, 6, 8, 10]) AS span FROM numbered) e
    JOIN numbered m
        ON m.league = e.league AND m.team = e.team AND m.age BETWEEN e.age AND e.age + span - 1
    GROUP BY e.league, e.team, e.match_seq, e.age, span
)
SELECT *,
    attack_home / nullif(matches_home, 0) AS avg_home_att,
    attack_away / nullif(matches_away, 0) AS avg_away_att,
    defence_home / nullif(matches_home, 0) AS avg_home_def,
    defence_away / nullif(matches_away, 0) AS avg_away_def
FROM totals
