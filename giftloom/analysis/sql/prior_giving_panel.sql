-- Each donation with what preceded it.
-- uses: unique_donations
SELECT
    donation_id, fund_id, currencycode, created_at, amount,
    row_number() OVER giving AS gift_no,
    lag(amount) OVER giving AS previous_amount,
    date_diff('second', lag(created_at) OVER giving, created_at) AS seconds_since_previous,
    avg(amount) OVER (giving ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS mean_previous_10,
    coalesce(sum(amount) OVER (giving ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS raised_before
FROM unique_donations
WHERE fund_id IS NOT NULL AND created_at IS NOT NULL AND isfinite(amount)
WINDOW giving AS (PARTITION BY fund_id, currencycode ORDER BY created_at, donation_id)
