-- uses: form_by_span, team_history
WITH outcomes AS (
    SELECT *, lag(match_seq) OVER (PARTITION BY league, team ORDER BY match_seq) AS previous_seq
    FROM team_history
), cases AS (
    SELECT span, o.xg, o.xga, avg_home_att, avg_away_att, avg_home_def, avg_away_def
    FROM outcomes o
    JOIN form_by_span f ON f.league = o.league AND f.team = o.team AND f.match_seq = o.previous_seq
    WHERE span_matches = span
        AND o.xg + o.xga + avg_home_att + avg_away_att + avg_home_def + avg_away_def IS NOT NULL
), settings AS (
    SELECT span, unnest([1.0, 1.3]) AS w FROM (SELECT unnest([4, 6, 8, 10]) AS span)
)
SELECT span AS span_matches, (100 * w)::INT AS weight_pct, count(xg) AS cases,
    avg(abs(xg - (w * avg_away_att + avg_home_att) / (1 + w))) AS attack_error,
    avg(abs(xga - (w * avg_home_def + avg_away_def) / (1 + w))) AS defence_error
FROM settings LEFT JOIN cases USING (span)
GROUP BY span, w
