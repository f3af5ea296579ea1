-- Each page's figures beside those of its distinct donations.
-- uses: dim_fundraisers, unique_donations
SELECT
    fund_id,
    n_donors,
    count(donation_id) AS donation_count,
    progress,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_total,
    n_donors = donation_count AS count_matches,
    CASE WHEN isfinite(progress) THEN abs(progress - amount_total) <= 0.005 END AS amount_matches
FROM dim_fundraisers LEFT JOIN unique_donations USING (fund_id)
GROUP BY fund_id, n_donors, progress
