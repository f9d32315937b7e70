SELECT fetch_id, url,
    CASE WHEN regexp_full_match(url, 'https://stats\.example/league/[^/?]+/') THEN 'league'
        WHEN regexp_full_match(url, 'https://stats\.example/team/[^/?]+/24') THEN 'team'
        WHEN regexp_full_match(url, 'https://stats\.example/player/[^/?]+') THEN 'player'
        ELSE 'other' END AS kind,
    http_status, fetched_at, strlen(html) AS html_bytes, sha256(html) AS html_sha256
FROM site_pages
