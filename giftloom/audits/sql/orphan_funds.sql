-- The funded ids that the dimension lacks.
-- uses: fact_donations, dim_fundraisers, event_membership
SELECT
    fund_id,
    count(*) AS donation_count,
    min(donation_date) AS first_donation_date,
    max(donation_date) AS last_donation_date,
    fund_id IN (SELECT fund_id FROM event_membership) AS in_event
FROM fact_donations ANTI JOIN dim_fundraisers USING (fund_id)
WHERE fund_id IS NOT NULL
GROUP BY fund_id
