-- One week of fixture_picks_backtest: the reports over the tables as they stood, and the outcome.
-- uses: fixture_picks, squad_picks, squad_picks_best, replayed_monday
-- with: replayed_monday for as_of
-- with: history_then for team_history
-- with: fixtures_then for fixture_list
-- with: log_then for match_log
-- with: totals_then for season_totals
-- with: roster_shortlist_then for roster_shortlist
WITH picked AS (
    SELECT league, player_id, 'fixture_picks' AS report FROM fixture_picks
    UNION
    SELECT league, player_id, 'squad_picks' FROM squad_picks
    UNION
    SELECT league, player_id, 'squad_picks_best' FROM squad_picks_best
), that_week AS (
    SELECT DISTINCT *
    FROM player_matches
    WHERE date_trunc('week', match_date::DATE) = (FROM replayed_monday)
)
SELECT p.league, (FROM replayed_monday)::DATE AS week_start, report,
    count(DISTINCT p.player_id) AS picks, count(DISTINCT m.player_id) AS picks_who_played,
    coalesce(sum(m.minutes_played), 0) AS minutes_played,
    coalesce(sum(m.goals), 0) AS goals, coalesce(sum(m.assists), 0) AS assists,
    coalesce(sum(xg), 0) + coalesce(sum(xa), 0) AS xtotal,
    (coalesce(sum(m.goals), 0) + coalesce(sum(m.assists), 0)) / picks AS returns_per_pick
FROM picked p LEFT JOIN that_week m ON m.league = p.league AND m.player_id = p.player_id
GROUP BY p.league, report
