-- The size of each curated table.
-- uses: fact_donations, dim_fundraisers, fundraiser_text, event_membership
SELECT 'fact_donations' AS table_name, count(*) AS row_count FROM fact_donations
UNION ALL SELECT 'dim_fundraisers', count(*) FROM dim_fundraisers
UNION ALL SELECT 'fundraiser_text', count(*) FROM fundraiser_text
UNION ALL SELECT 'event_membership', count(*) FROM event_membership
