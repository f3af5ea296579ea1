-- Each raw spelling of a launch date, with its cleaned value.
-- uses: typed_donations, typed_fundraisers
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', 'date_created', raw.date_created, fundraiser_date_created
    FROM typed_donations
    UNION ALL
    SELECT 'raw_fundraisers', 'date_created', raw.date_created, date_created FROM typed_fundraisers
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
