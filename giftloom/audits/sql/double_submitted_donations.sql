-- Donations that repeat an earlier one's checkout, fundraiser, amount and currency.
-- uses: unique_donations
SELECT
    donation_id, checkout_id, fund_id, amount, currencycode,
    first_value(donation_id) OVER payment AS original_donation_id,
    date_diff('second', first_value(created_at) OVER payment, created_at) AS seconds_later
FROM unique_donations
WHERE trim(checkout_id, '0.') != '' AND fund_id IS NOT NULL AND isfinite(amount)
WINDOW payment AS (
    PARTITION BY checkout_id, fund_id, amount, currencycode ORDER BY created_at, donation_id
)
QUALIFY row_number() OVER payment > 1
