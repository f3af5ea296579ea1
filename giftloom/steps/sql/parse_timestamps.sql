-- Each raw spelling of a donation time, with its cleaned value.
-- uses: typed_donations
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', 'created_at', raw.created_at, created_at FROM typed_donations
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
