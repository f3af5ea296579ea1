-- Each fundraiser's days from its launch to its last donation.
-- uses: gifts, dim_fundraisers
WITH aged AS (
    SELECT
        fund_id, date_created, goal, donation_date, face_value,
        greatest(donation_date - date_created, 0) AS day_no
    FROM dim_fundraisers LEFT JOIN (FROM gifts WHERE donation_date IS NOT NULL) USING (fund_id)
    WHERE date_created IS NOT NULL
),
calendar AS (
    SELECT fund_id, date_created, goal, unnest(generate_series(0, max(day_no)))::INT AS day_no
    FROM aged
    GROUP BY fund_id, date_created, goal
),
days AS (
    SELECT
        calendar.*,
        count(donation_date) AS donation_count,
        coalesce(sum(face_value), 0) AS amount_total
    FROM calendar LEFT JOIN aged USING (fund_id, day_no)
    GROUP BY ALL
)
SELECT
    fund_id,
    date_created + day_no AS panel_date,
    day_no, donation_count, amount_total,
    coalesce(sum(amount_total) OVER (
        PARTITION BY fund_id ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS raised_before,
    CASE WHEN isfinite(goal) AND goal > 0 THEN raised_before >= goal - 0.005 END AS goal_met_before
FROM days
