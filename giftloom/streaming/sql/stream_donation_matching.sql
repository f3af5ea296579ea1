-- Each donation with whether its fundraiser was ever scraped.
-- uses: fact_donations, dim_fundraisers
SELECT
    donation_id, fund_id, amount, created_at,
    CASE
        WHEN fund_id IS NULL THEN 'no_key'
        WHEN fund_id IN (SELECT fund_id FROM dim_fundraisers) THEN 'released'
        ELSE 'waiting'
    END AS status
FROM fact_donations
