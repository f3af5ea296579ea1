-- Every state in every week.
-- uses: funds, gifts
WITH located AS (
    FROM funds WHERE state IS NOT NULL AND date_created IS NOT NULL
),
activity AS (
    SELECT
        state, in_event, date_trunc('week', date_created) AS monday, true AS is_launch, NULL AS usd
    FROM located
    UNION ALL
    SELECT state, in_event, date_trunc('week', donation_date), false, usd
    FROM located JOIN gifts USING (fund_id)
    WHERE donation_date IS NOT NULL
),
grid AS (
    SELECT
        state,
        unnest((SELECT generate_series(min(monday), max(monday), INTERVAL 7 DAY) FROM activity))
            AS monday
    FROM (SELECT DISTINCT state FROM located)
)
SELECT
    state,
    monday::DATE AS week_start,
    count(*) FILTER (is_launch AND in_event) AS event_launches,
    count(*) FILTER (is_launch AND NOT in_event) AS other_launches,
    count(*) FILTER (NOT is_launch AND in_event) AS event_donations,
    count(*) FILTER (NOT is_launch AND NOT in_event) AS other_donations,
    coalesce(sum(usd) FILTER (in_event), 0) AS event_usd,
    coalesce(sum(usd) FILTER (NOT in_event), 0) AS other_usd
FROM grid LEFT JOIN activity USING (state, monday)
GROUP BY ALL
