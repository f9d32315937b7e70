-- uses: scan_pages
SELECT date_trunc('hour', fetched_at) AS hour_start, kind, count(*) AS fetches,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    fetches - succeeded - throttled AS failed,
    coalesce(sum(html_bytes), 0)::BIGINT AS html_bytes
FROM scan_pages
GROUP BY hour_start, kind
