-- uses: match_log
WITH entries AS (
    SELECT league, player_id, match_seq, match_date::DATE AS played_on,
        xg + xa AS output, goals + assists AS delivered,
        unnest(generate_series(DATE '2024-06-03', DATE '2025-01-06', INTERVAL 7 DAY))::DATE
            AS week_start
    FROM match_log
    WHERE xg + xa + goals + assists IS NOT NULL
), aged AS (
    SELECT *, played_on < week_start AS earlier,
        row_number() OVER (
            PARTITION BY league, player_id, week_start, played_on < week_start
            ORDER BY played_on DESC, match_seq
        ) AS age
    FROM entries
    WHERE played_on < week_start + 7
), candidates AS (
    SELECT league, week_start, coalesce(sum(delivered) FILTER (NOT earlier), 0) AS delivered,
        row_number() OVER (
            PARTITION BY league, week_start
            ORDER BY round(sum(output) FILTER (earlier AND age <= 6), 9) DESC, player_id
        ) <= 20 AS picked
    FROM aged
    GROUP BY league, week_start, player_id
    HAVING count(*) FILTER (earlier) > 3 AND week_start - max(played_on) FILTER (earlier) < 15
)
SELECT league, week_start, count(*) AS candidates, count(*) FILTER (picked) AS picks,
    sum(if(picked, delivered, 0)) AS pick_returns, sum(if(picked, 0, delivered)) AS other_returns
FROM candidates
GROUP BY league, week_start
