-- Each event's days from its first donation to its last.
-- uses: gifts, event_membership
WITH event_gifts AS (
    FROM gifts JOIN event_membership USING (fund_id) WHERE donation_date IS NOT NULL
),
calendar AS (
    SELECT event_id, first_date + day_no AS donation_date, day_no
    FROM (
        SELECT
            event_id,
            min(donation_date) AS first_date,
            unnest(generate_series(0, max(donation_date) - min(donation_date)))::INT AS day_no
        FROM event_gifts
        GROUP BY event_id
    )
),
days AS (
    SELECT
        event_id, donation_date, day_no,
        count(fund_id) AS donation_count,
        count(DISTINCT fund_id) AS active_funds,
        coalesce(sum(usd), 0) AS usd_total
    FROM calendar LEFT JOIN event_gifts USING (event_id, donation_date)
    GROUP BY ALL
)
SELECT
    *,
    sum(usd_total) OVER (PARTITION BY event_id ORDER BY day_no) AS usd_to_date,
    (sum(donation_count) OVER (PARTITION BY event_id ORDER BY day_no ROWS 6 PRECEDING))::BIGINT
        AS donations_7d
FROM days
