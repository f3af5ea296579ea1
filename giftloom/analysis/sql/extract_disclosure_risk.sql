-- How many anonymous gifts stand alone, or nearly, given what an outsider may know of them.
-- uses: unique_donations
WITH crowds AS (
    SELECT
        count(*) OVER (PARTITION BY fund_id) AS fund,
        count(*) OVER (PARTITION BY fund_id, donation_date) AS fund_and_date,
        count(*) OVER (PARTITION BY fund_id, donation_date, amount, currencycode)
            AS fund_date_and_amount
    FROM unique_donations
    WHERE is_anonymous IS NOT false
)
SELECT
    known,
    count(*) AS anonymous_donations,
    count(*) FILTER (crowd = 1) AS alone,
    count(*) FILTER (crowd < 5) AS in_small_crowd,
    avg(1 / crowd) AS match_probability
FROM (UNPIVOT crowds ON COLUMNS(*) INTO NAME known VALUE crowd)
GROUP BY known
