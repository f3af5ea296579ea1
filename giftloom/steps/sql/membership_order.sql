-- The links in key order.
-- uses: event_membership
SELECT * FROM event_membership ORDER BY event_id, fund_id
