-- The events that share fundraisers.
-- uses: event_membership
WITH sized AS (
    SELECT event_id, fund_id, count(*) OVER (PARTITION BY event_id) AS funds FROM event_membership
)
SELECT
    a.event_id AS event_a,
    b.event_id AS event_b,
    a.funds AS funds_a,
    b.funds AS funds_b,
    count(*) AS shared_funds,
    count(*) / (a.funds + b.funds - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.fund_id = b.fund_id AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id, a.funds, b.funds
