-- The eleven quality counts.
-- uses: curated_layer, fact_donations, dim_fundraisers, event_membership
SELECT table_name || '_rows' AS check_name, row_count AS check_value FROM curated_layer
UNION ALL
SELECT
    'donations_missing_' || unnest(['fund_id', 'amount', 'created_at']),
    count(*) - unnest([count(fund_id), count(amount), count(created_at)])
FROM fact_donations
UNION ALL
SELECT 'fundraisers_missing_fund_id', count(*) - count(fund_id) FROM dim_fundraisers
UNION ALL
SELECT 'duplicate_event_memberships', count(*)
FROM (FROM event_membership QUALIFY row_number() OVER (PARTITION BY event_id, fund_id) = 2)
UNION ALL
SELECT 'fundraiser_ids_with_duplicates', count(*)
FROM (FROM dim_fundraisers QUALIFY row_number() OVER (PARTITION BY fund_id) = 2)
UNION ALL
SELECT 'donation_funds_without_fundraiser', count(DISTINCT fund_id)
FROM fact_donations ANTI JOIN dim_fundraisers USING (fund_id)
