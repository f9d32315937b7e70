WITH counted AS (
    SELECT DISTINCT league, team, s.player_id, match_seq, xg, xga, EXISTS (
        FROM player_matches m
        WHERE m.player_id = s.player_id AND m.league = s.league
            AND m.match_date::DATE = kickoff_at::DATE
    ) AS played
    FROM team_past_matches
    JOIN team_match_dates USING (league, team, match_seq)
    JOIN player_spells s USING (league, team)
    WHERE s.player_id IN (SELECT player_id FROM player_matches) AND s.spell_id = (
        SELECT c.spell_id
        FROM player_spells c
        WHERE c.player_id = s.player_id AND c.joined_at <= kickoff_at
            AND kickoff_at < coalesce(c.left_at, 'infinity')
        ORDER BY c.joined_at DESC, c.spell_id DESC
        LIMIT 1
    )
)
SELECT league, team, player_id,
    count(*) FILTER (played) AS matches_with, count(*) FILTER (NOT played) AS matches_without,
    avg(xg) FILTER (played) AS xg_with, avg(xga) FILTER (played) AS xga_with,
    avg(xg) FILTER (NOT played) AS xg_without, avg(xga) FILTER (NOT played) AS xga_without,
    count(*) FILTER (NOT played_since) AS missed_in_a_row
FROM (
    SELECT *, bool_or(played) OVER (
        PARTITION BY league, team, player_id ORDER BY match_seq DESC
    ) AS played_since
    FROM counted
)
GROUP BY ALL
