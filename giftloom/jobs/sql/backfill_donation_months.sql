-- Each month's donations before and after the export's new ids are added.
-- uses: fact_donations, fact_donations(raw_donations = load_raw_donations) AS incoming
SELECT
    coalesce(strftime(donation_date, '%Y-%m'), 'unknown') AS donation_month,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT donation_date, false AS is_added FROM fact_donations
    UNION ALL
    SELECT donation_date, true
    FROM incoming ANTI JOIN fact_donations USING (donation_id)
    WHERE donation_id IS NOT NULL
)
GROUP BY ALL
