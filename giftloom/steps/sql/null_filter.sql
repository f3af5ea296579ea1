-- The donations without a fund id.
-- uses: fact_donations
SELECT * FROM fact_donations WHERE fund_id IS NULL
