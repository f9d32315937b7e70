-- uses: match_log
WITH examples AS (
    SELECT league, xg, xa, goals + assists - 1.2 * xg - xa AS miss
    FROM match_log
    WHERE xg + xa + goals + assists IS NOT NULL
), moments AS (
    SELECT league, sum(xg * xg) + 1 AS gg, sum(xg * xa) AS ga, sum(xa * xa) + 1 AS aa,
        sum(xg * miss) AS gm, sum(xa * miss) AS am
    FROM examples
    GROUP BY league
), corrections AS (
    SELECT league, (aa * gm - ga * am) / (gg * aa - ga * ga) AS on_xg,
        (gg * am - ga * gm) / (gg * aa - ga * ga) AS on_xa
    FROM moments
)
SELECT league, count(*) AS examples, 1.2 + on_xg AS xg_weight, 1 + on_xa AS xa_weight,
    avg(pow(miss - on_xg * xg - on_xa * xa, 2)) AS fitted_error, avg(miss * miss) AS fixed_error
FROM examples JOIN corrections USING (league)
GROUP BY league, on_xg, on_xa
