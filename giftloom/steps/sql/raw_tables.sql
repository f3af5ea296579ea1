-- The rows that each export gives.
-- uses: load_raw_donations, load_raw_fundraisers
SELECT 'donations' AS table_name, count(*) AS row_count FROM load_raw_donations
UNION ALL
SELECT 'fundraisers', count(*) FROM load_raw_fundraisers
