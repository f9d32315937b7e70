-- uses: successful_fetches
SELECT url, kind, fetch_id, fetched_at, fetches, versions
FROM successful_fetches
JOIN (
    SELECT url, count(*) AS fetches, count(DISTINCT html) FILTER (http_status = 200) AS versions
    FROM site_pages
    GROUP BY url
) USING (url)
WHERE is_current
