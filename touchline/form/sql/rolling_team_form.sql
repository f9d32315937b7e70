-- uses: form_by_span
SELECT league, team, match_seq, span_matches,
    avg_home_att + avg_away_att AS attacking_rating,
    avg_home_def + avg_away_def AS defending_rating
FROM form_by_span
WHERE span = 6
