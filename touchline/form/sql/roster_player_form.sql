-- uses: player_form
-- with: roster_recent_matches for match_opponent
SELECT * FROM player_form
