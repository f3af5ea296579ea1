-- The fact table with the amounts that count at face value and in dollars.
-- uses: fact_donations
SELECT
    *,
    CASE WHEN isfinite(amount) THEN amount END AS face_value,
    CASE WHEN currencycode = 'USD' THEN face_value END AS usd
FROM fact_donations
