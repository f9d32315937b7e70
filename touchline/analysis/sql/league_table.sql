-- uses: team_history
WITH totals AS (
    SELECT league, team, count(scored + missed) AS played,
        count(*) FILTER (scored > missed) AS wins,
        count(*) FILTER (scored = missed) AS draws,
        count(*) FILTER (scored < missed) AS losses,
        coalesce(sum(scored) FILTER (missed IS NOT NULL), 0)::BIGINT AS goals_for,
        coalesce(sum(missed) FILTER (scored IS NOT NULL), 0)::BIGINT AS goals_against,
        3 * wins + draws AS points,
        coalesce(sum(xpts) FILTER (scored + missed IS NOT NULL), 0) AS xpts
    FROM team_history
    GROUP BY league, team
)
SELECT *,
    row_number() OVER (
        PARTITION BY league
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team
    )::INT AS place,
    row_number() OVER (PARTITION BY league ORDER BY round(xpts, 9) DESC, team)::INT AS xpts_place
FROM totals
