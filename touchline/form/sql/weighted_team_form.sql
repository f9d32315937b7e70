-- uses: form_by_span
SELECT * EXCLUDE (match_seq, age, span, span_matches),
    1.3 * avg_home_def + avg_away_def AS defending_rating,
    1.3 * avg_away_att + avg_home_att AS attacking_rating
FROM form_by_span
WHERE age = 1 AND span = 8
