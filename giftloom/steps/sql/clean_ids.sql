-- Each raw spelling of a fund id, with its cleaned value.
-- uses: typed_donations, typed_fundraisers
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', 'fund_id', raw.fund_id, fund_id FROM typed_donations
    UNION ALL
    SELECT 'raw_fundraisers', 'fund_id', raw.fund_id, fund_id FROM typed_fundraisers
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
