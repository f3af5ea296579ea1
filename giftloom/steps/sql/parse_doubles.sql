-- Each raw spelling of an amount, with its cleaned value.
-- uses: typed_donations, typed_fundraisers
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', 'amount', raw.amount, amount FROM typed_donations
    UNION ALL
    SELECT 'raw_fundraisers', 'progress', raw.progress, progress FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'goal', raw.goal, goal FROM typed_fundraisers
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
