-- Each event's ten largest positive totals.
-- uses: gifts, event_membership, fundraiser_text
SELECT
    event_id,
    (row_number() OVER (PARTITION BY event_id ORDER BY usd_total DESC, fund_id))::INT AS place,
    fund_id, title, usd_total,
    usd_total / sum(usd_total) OVER (PARTITION BY event_id) AS event_share
FROM event_membership
JOIN (SELECT fund_id, round(sum(usd), 2) AS usd_total FROM gifts GROUP BY fund_id) USING (fund_id)
LEFT JOIN fundraiser_text USING (fund_id)
WHERE usd_total > 0
QUALIFY place <= 10
