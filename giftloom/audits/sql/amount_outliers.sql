-- The amounts that are not finite, not positive or above their currency's 99.9th percentile.
-- uses: fact_donations
WITH cutoffs AS (
    SELECT currencycode, list(amount ORDER BY amount)[(999 * count(*) + 999) // 1000] AS cutoff
    FROM fact_donations
    WHERE isfinite(amount) AND amount > 0
    GROUP BY currencycode
)
SELECT
    donation_id, fund_id, gift.currencycode, amount, cutoff,
    CASE
        WHEN NOT isfinite(amount) THEN 'not_finite'
        WHEN amount <= 0 THEN 'not_positive'
        WHEN amount > cutoff THEN 'extreme'
    END AS reason
FROM fact_donations AS gift
LEFT JOIN cutoffs ON gift.currencycode IS NOT DISTINCT FROM cutoffs.currencycode
WHERE reason IS NOT NULL
