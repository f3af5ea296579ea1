-- The raw values of donations without a usable fundraiser, amount or time.
-- uses: typed_donations
SELECT
    raw.__index_0 AS raw_index,
    donation_id,
    raw.fund_id AS raw_fund_id,
    raw.amount AS raw_amount,
    raw.created_at AS raw_created_at,
    fund_id IS NULL AS missing_fund_id,
    amount IS NULL AS missing_amount,
    created_at IS NULL AS missing_created_at
FROM typed_donations
WHERE missing_fund_id OR missing_amount OR missing_created_at
