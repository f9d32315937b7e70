-- uses: player_shortlist
WITH changes AS (
    SELECT 'https://stats.example/team/' || replace(team, ' ', '%20') || '/24' AS url, updated_at
    FROM fixture_updates
    UNION ALL
    SELECT 'https://stats.example/player/' || player_id, updated_at
    FROM fixture_updates JOIN player_shortlist USING (league, team)
    WHERE is_result
    UNION ALL
    SELECT 'https://stats.example/league/' || league || '/', updated_at
    FROM fixture_updates
    WHERE is_result
)
SELECT url, changed_at, count(fetch_id) AS attempts,
    CASE WHEN bool_or(http_status = 200) THEN 'fetched' WHEN attempts = 0 THEN 'new'
        ELSE 'failed' END AS fetch_state,
    max(p.fetched_at) FILTER (http_status = 200) AS fetched_at
FROM (SELECT url, max(updated_at) AS changed_at FROM changes GROUP BY url)
LEFT JOIN site_pages p USING (url)
GROUP BY url, changed_at
HAVING count(*) FILTER (http_status = 200 AND p.fetched_at >= changed_at) = 0
