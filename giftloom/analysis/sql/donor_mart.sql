-- One row per donor profile.
-- uses: unique_donations, event_membership
WITH reach AS (
    SELECT profile_url, count(DISTINCT event_id) AS events, count(DISTINCT donation_id) AS gifts
    FROM unique_donations JOIN event_membership USING (fund_id)
    GROUP BY profile_url
)
SELECT
    profile_url,
    count(*) AS donation_count,
    count(DISTINCT fund_id) AS fund_count,
    coalesce(sum(amount) FILTER (currencycode = 'USD' AND isfinite(amount)), 0) AS usd_total,
    min(created_at) AS first_donation_at,
    max(created_at) AS last_donation_at,
    coalesce(any_value(gifts), 0) AS event_donation_count,
    coalesce(any_value(events), 0) AS event_count
FROM unique_donations LEFT JOIN reach USING (profile_url)
WHERE profile_url IS NOT NULL
GROUP BY profile_url
