-- One row per fundraiser.
-- uses: funds, gifts
SELECT
    funds.fund_id, tag, state, date_created, goal, event_count,
    count(gifts.fund_id) AS donation_count,
    count(DISTINCT profile_url) AS donor_count,
    count(*) FILTER (is_anonymous) AS anonymous_count,
    count(*) FILTER (is_offline) AS offline_count,
    coalesce(sum(usd), 0) AS usd_total,
    median(usd) AS usd_median,
    min(created_at) AS first_donation_at,
    max(created_at) AS last_donation_at
FROM funds LEFT JOIN gifts ON funds.fund_id = gifts.fund_id
GROUP BY ALL
