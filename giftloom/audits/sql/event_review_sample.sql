-- Each event's first 20 known fundraisers in hash order.
-- uses: event_membership, fundraiser_text
SELECT
    event_id,
    (row_number() OVER (PARTITION BY event_id ORDER BY sha256(event_id || ':' || fund_id)))::INT
        AS draw_no,
    fund_id, title, url,
    count(*) OVER (PARTITION BY event_id) AS candidate_count,
    candidate_count / least(candidate_count, 20) AS weight
FROM event_membership JOIN fundraiser_text USING (fund_id)
QUALIFY draw_no <= 20
