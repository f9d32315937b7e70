-- uses: cast_roster_metrics
WITH shares AS (
    SELECT league, team, player_id, xtotal,
        if(sum(xtotal) OVER squad > 0, xtotal / sum(xtotal) OVER squad, NULL) AS team_share,
        row_number() OVER (squad ORDER BY round(xtotal, 9) DESC, player_id)::INT AS place
    FROM cast_roster_metrics
    WHERE xtotal IS NOT NULL
    WINDOW squad AS (PARTITION BY league, team)
)
SELECT *, sum(team_share) OVER (PARTITION BY league, team ORDER BY place) AS running_share,
    coalesce(round(running_share - team_share, 9) < 0.5, false) AS is_core
FROM shares
