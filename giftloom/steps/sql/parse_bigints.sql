-- Each raw spelling of an integer, with its cleaned value.
-- uses: typed_donations, typed_fundraisers
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', '__index_0', raw.__index_0, source_index FROM typed_donations
    UNION ALL
    SELECT 'raw_fundraisers', '__index_0', raw.__index_0, source_index FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'n_donors', raw.n_donors, n_donors FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'length', raw.length, length FROM typed_fundraisers
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
