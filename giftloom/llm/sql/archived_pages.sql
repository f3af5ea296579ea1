-- The record that each page gets when payloads of 1,000 bytes or more are stored only once.
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id, 'revisit', 'response')
        AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
