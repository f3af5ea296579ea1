-- Each donation with its fundraiser and events.
-- uses: fact_donations, dim_fundraisers, event_membership
SELECT
    donation_id, fund_id, amount, currencycode, created_at, is_anonymous,
    tag, city, state, goal, date_created,
    (donation_date - date_created)::INT AS days_since_launch,
    coalesce(events, []) AS event_ids
FROM fact_donations
LEFT JOIN dim_fundraisers USING (fund_id)
LEFT JOIN (
    SELECT fund_id, list(event_id ORDER BY event_id) AS events FROM event_membership GROUP BY ALL
) USING (fund_id)
