WITH failures AS (
    SELECT *,
        fetched_at - lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
            > INTERVAL 30 MINUTE AS begins
    FROM site_pages
    WHERE http_status IS DISTINCT FROM 200
)
SELECT url, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
    count(*) AS failures, count(*) FILTER (http_status = 429) AS throttled
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY url ORDER BY fetched_at) AS outage
    FROM failures
)
GROUP BY url, outage
