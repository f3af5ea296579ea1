-- The donors of each cohort who gave in each later month.
-- uses: fact_donations, event_membership
WITH dated AS (
    SELECT *, min(donation_date) OVER (PARTITION BY profile_url) AS first_date
    FROM fact_donations
    WHERE profile_url IS NOT NULL AND donation_date IS NOT NULL
),
donors AS (
    SELECT
        profile_url,
        date_trunc('month', first_date)::DATE AS cohort_month,
        count(event_id) > 0 AS via_event
    FROM dated LEFT JOIN event_membership USING (fund_id)
    WHERE donation_date = first_date
    GROUP BY ALL
)
SELECT
    cohort_month,
    via_event,
    date_diff('month', cohort_month, donation_date)::INT AS months_since,
    count(DISTINCT profile_url) AS active_donors,
    cohort_size,
    active_donors / cohort_size AS retention
FROM dated
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month, via_event) AS cohort_size FROM donors)
    USING (profile_url)
GROUP BY cohort_month, via_event, months_since, cohort_size
