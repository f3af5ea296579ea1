-- The donation and checkout ids that several rows share.
-- uses: fact_donations
SELECT
    key_name, key_value,
    count(*) AS row_count,
    count(DISTINCT gift) AS version_count,
    count(DISTINCT gift.fund_id) AS fund_count
FROM (
    SELECT 'donation_id' AS key_name, donation_id AS key_value, gift FROM fact_donations AS gift
    UNION ALL
    SELECT 'checkout_id', checkout_id, gift FROM fact_donations AS gift
)
GROUP BY key_name, key_value
HAVING row_count > 1
