-- The first scrape of each donation id.
-- uses: typed_donations
SELECT * EXCLUDE (raw, source_index)
FROM typed_donations
WHERE donation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY donation_id
    ORDER BY
        source_index, raw.amount, raw.is_offline, raw.is_anonymous, raw.created_at, raw.name,
        raw.profile_url, raw.verified, raw.currencycode, raw.fund_id, raw.checkout_id,
        raw.date_created
) = 1
