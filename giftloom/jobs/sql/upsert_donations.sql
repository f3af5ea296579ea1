-- The keyed donations after the newer export is merged in.
-- uses: unique_donations, unique_donations(raw_donations = load_raw_donations) AS incoming
SELECT
    incoming.*,
    CASE
        WHEN stored.donation_id IS NULL THEN 'inserted'
        WHEN stored IS NOT DISTINCT FROM incoming THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM incoming LEFT JOIN unique_donations AS stored ON stored.donation_id = incoming.donation_id
UNION ALL
SELECT *, 'kept' FROM unique_donations ANTI JOIN incoming USING (donation_id)
