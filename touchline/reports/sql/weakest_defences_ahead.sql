-- uses: weakest_attacks_ahead
SELECT * EXCLUDE (place, defence_place), defence_place AS place
FROM weakest_attacks_ahead
WHERE defence_place <= 20
