-- The unescaped literal of every script of every successful fetch.
-- uses: successful_fetches
WITH pages AS (
    SELECT * EXCLUDE (html),
        [
            regexp_extract(element, '(?is)^<[^>]*>(.*)</script\s*>$', 1)
            FOR element IN regexp_extract_all(
                html, '(?is)<!--.*?(?:-->|$)|<script(?:[\s/][^>]*)?>.*?</script\s*>'
            )
            IF NOT starts_with(element, '<!--')
        ] AS bodies
    FROM successful_fetches
), scripts AS (
    SELECT * EXCLUDE (bodies), unnest(bodies) AS body,
        (generate_subscripts(bodies, 1) - 1)::INT AS script_index
    FROM pages
), literals AS (
    SELECT * EXCLUDE (body), body[instr(body, '(''') + 2 : instr(body, ''')') - 1] AS literal
    FROM scripts
    WHERE instr(body, '(''') > 0 AND instr(body, ''')') >= instr(body, '(''') + 2
)
SELECT * EXCLUDE (literal),
    coalesce(array_to_string([
        CASE WHEN length(token) = 1 OR token[1] <> '\' THEN token
            WHEN token[2] IN ('x', 'u') THEN chr(('0x' || token[3:])::INT)
            ELSE translate(token[2], 'nrt', chr(10) || chr(13) || chr(9)) END
        FOR token IN regexp_extract_all(
            literal, '\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\[\\''"nrt]|\\|[^\\]+'
        )
    ], ''), '') AS payload
FROM literals
