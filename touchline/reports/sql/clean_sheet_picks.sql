-- uses: venue_ratings, regular_players
WITH safest AS (
    SELECT league, team, count(*) AS fixtures,
        sum(exp(-(defending_rating + attack_of_team_against) / 2)) AS expected_clean_sheets,
        row_number() OVER (
            PARTITION BY league ORDER BY round(expected_clean_sheets, 9) DESC, team
        )::INT AS team_place
    FROM venue_ratings
    GROUP BY league, team
    HAVING count(defending_rating + attack_of_team_against) = count(*)
    QUALIFY team_place <= 6
)
SELECT s.league, team, player_id, player_name, split_part(positions, ' ', 1) AS player_role,
    minutes_played / games AS minutes_per_game, fixtures, expected_clean_sheets, team_place
FROM safest s JOIN regular_players p ON p.league = s.league AND p.team_title = s.team
WHERE player_role IN ('GK', 'D')
