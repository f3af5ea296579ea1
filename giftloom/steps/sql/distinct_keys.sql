-- The funded ids.
-- uses: fact_donations
SELECT DISTINCT fund_id FROM fact_donations WHERE fund_id IS NOT NULL
