-- Totals per fundraiser, day and currency.
-- uses: gifts
SELECT
    fund_id, donation_date, currencycode,
    count(*) AS donation_count,
    coalesce(sum(face_value), 0) AS amount_total,
    max(face_value) AS largest_amount
FROM gifts
WHERE fund_id IS NOT NULL AND donation_date IS NOT NULL
GROUP BY ALL
