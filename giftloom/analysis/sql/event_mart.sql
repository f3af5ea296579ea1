-- One row per event.
-- uses: event_membership, dim_fundraisers, gifts
SELECT
    event_id,
    event_name,
    count(DISTINCT link.fund_id) AS fund_count,
    min(date_created) AS first_launch,
    count(gifts.fund_id) AS donation_count,
    count(DISTINCT profile_url) AS donor_count,
    coalesce(sum(usd), 0) AS usd_total,
    median(usd) AS usd_median
FROM event_membership AS link
LEFT JOIN dim_fundraisers USING (fund_id)
LEFT JOIN gifts USING (fund_id)
GROUP BY ALL
