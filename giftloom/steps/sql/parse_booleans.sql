-- Each raw spelling of a flag, with its cleaned value.
-- uses: typed_donations
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', 'is_offline', raw.is_offline, is_offline FROM typed_donations
    UNION ALL
    SELECT 'raw_donations', 'is_anonymous', raw.is_anonymous, is_anonymous FROM typed_donations
    UNION ALL
    SELECT 'raw_donations', 'verified', raw.verified, verified FROM typed_donations
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
