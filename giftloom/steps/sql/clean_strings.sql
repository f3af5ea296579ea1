-- Each raw spelling of a text, with its cleaned value.
-- uses: typed_donations, typed_fundraisers
SELECT table_name, column_name, raw_value, count(*) AS row_count, cleaned_value
FROM (
    SELECT 'raw_donations', 'donation_id', raw.donation_id, donation_id FROM typed_donations
    UNION ALL
    SELECT 'raw_donations', 'name', raw.name, name FROM typed_donations
    UNION ALL
    SELECT 'raw_donations', 'profile_url', raw.profile_url, profile_url FROM typed_donations
    UNION ALL
    SELECT 'raw_donations', 'currencycode', raw.currencycode, currencycode FROM typed_donations
    UNION ALL
    SELECT 'raw_donations', 'checkout_id', raw.checkout_id, checkout_id FROM typed_donations
    UNION ALL
    SELECT 'raw_fundraisers', 'title', raw.title, title FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'tag', raw.tag, tag FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'description', raw.description, description FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'organizer_name', raw.organizer_name, organizer_name
    FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'organizer_city', raw.organizer_city, organizer_city
    FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'url', raw.url, url FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'city', raw.city, city FROM typed_fundraisers
    UNION ALL
    SELECT 'raw_fundraisers', 'state', raw.state, state FROM typed_fundraisers
) AS spellings (table_name, column_name, raw_value, cleaned_value)
GROUP BY ALL
