-- uses: player_form
SELECT league, player_id,
    row_number() OVER (ORDER BY round(xtotal, 9) DESC, player_id)::INT AS place,
    player_name, team, total_minutes_played, xtotal, xg, xa, key_passes, shots, goals, assists,
    latest_match
FROM (
    FROM player_form
    WHERE xtotal IS NOT NULL
    QUALIFY league = min(league) OVER (PARTITION BY player_id)
)
QUALIFY place <= 20
