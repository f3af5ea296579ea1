-- Donations per local date in four time zones.
-- uses: fact_donations
SELECT
    time_zone,
    timezone(time_zone, timezone('UTC', created_at))::DATE AS local_date,
    count(*) AS donation_count,
    count(*) FILTER (timezone(time_zone, timezone('UTC', created_at))::DATE <> donation_date)
        AS shifted_count
FROM
    fact_donations,
    unnest(['UTC', 'America/New_York', 'America/Chicago', 'America/Los_Angeles'])
        AS zones (time_zone)
WHERE created_at IS NOT NULL
GROUP BY time_zone, local_date
