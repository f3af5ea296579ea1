-- The three tables of donations after the requested donors are erased.
-- uses: fact_donations, unique_donations
WITH requested AS (
    SELECT profile_url FROM erasure_requests WHERE lower(profile_url) NOT IN ('', 'nan')
), stored AS (
    SELECT 'raw_donations' AS table_name, donation_id, fund_id, name, profile_url FROM raw_donations
    UNION ALL
    SELECT 'fact_donations', donation_id, fund_id, name, profile_url FROM fact_donations
    UNION ALL
    SELECT 'unique_donations', donation_id, fund_id, name, profile_url FROM unique_donations
), judged AS (
    SELECT *, profile_url IN (FROM requested) OR donation_id IN (
        SELECT donation_id FROM fact_donations SEMI JOIN requested USING (profile_url)
    ) AS is_affected
    FROM stored
)
SELECT
    table_name, donation_id, fund_id,
    if(is_affected, NULL, name) AS name, if(is_affected, NULL, profile_url) AS profile_url
FROM judged
