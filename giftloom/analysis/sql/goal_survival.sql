-- Kaplan-Meier curves of the days to goal.
-- uses: time_to_goal, funds, fact_donations
WITH durations AS (
    SELECT
        in_event,
        reached_at,
        greatest(0, coalesce(days_to_goal, greatest(
            (SELECT max(donation_date) FROM fact_donations), (SELECT max(date_created) FROM funds)
        ) - date_created))::INT AS day_no
    FROM time_to_goal JOIN funds USING (fund_id)
    WHERE date_created IS NOT NULL
),
days AS (
    SELECT
        in_event,
        day_no,
        (sum(count(*)) OVER (PARTITION BY in_event ORDER BY day_no DESC))::BIGINT AS at_risk,
        count(reached_at) AS reached,
        count(*) - count(reached_at) AS censored
    FROM durations
    GROUP BY in_event, day_no
)
SELECT *, product(1 - reached / at_risk) OVER (PARTITION BY in_event ORDER BY day_no) AS still_short
FROM days
