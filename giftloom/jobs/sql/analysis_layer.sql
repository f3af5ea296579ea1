-- The size of each analysis table, and the donations that it covers.
-- uses: donation_analysis_table, fundraiser_mart, event_mart, keyword_features
-- uses: fundraiser_day_panel, state_week_panel
SELECT 'donation_analysis_table' AS table_name, count(*) AS row_count, count(*) AS donations_covered
FROM donation_analysis_table
UNION ALL
SELECT 'fundraiser_mart', count(*), coalesce(sum(donation_count), 0)::BIGINT FROM fundraiser_mart
UNION ALL
SELECT 'event_mart', count(*), coalesce(sum(donation_count), 0)::BIGINT FROM event_mart
UNION ALL
SELECT 'keyword_features', count(*), NULL FROM keyword_features
UNION ALL
SELECT 'fundraiser_day_panel', count(*), coalesce(sum(donation_count), 0)::BIGINT
FROM fundraiser_day_panel
UNION ALL
SELECT 'state_week_panel', count(*), coalesce(sum(event_donations + other_donations), 0)::BIGINT
FROM state_week_panel
