-- Each cleaned donation once.
-- uses: fact_donations
SELECT DISTINCT * FROM fact_donations
