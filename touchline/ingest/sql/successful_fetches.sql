-- uses: scan_pages
SELECT p.*, kind, if(kind = 'league', split_part(p.url, '/', 5), NULL) AS league,
    row_number() OVER (PARTITION BY p.url ORDER BY p.fetched_at DESC, fetch_id DESC) = 1
        AS is_current
FROM site_pages p JOIN scan_pages USING (fetch_id)
WHERE p.http_status = 200
