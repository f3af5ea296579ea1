-- The change in a state's lead in other giving, by weeks since an event began there.
-- uses: state_week_panel, dim_fundraisers, event_membership
WITH launches AS (
    SELECT event_id, state, date_trunc('week', date_created)::DATE AS onset, count(*) AS members
    FROM event_membership JOIN dim_fundraisers USING (fund_id)
    WHERE state IS NOT NULL AND date_created IS NOT NULL
    GROUP BY ALL
), onsets AS (
    SELECT DISTINCT state, onset FROM launches
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY members DESC, onset, state) = 1
), gaps AS (
    SELECT
        here.state,
        week_start,
        avg(ln(1 + here.other_donations) - ln(1 + elsewhere.other_donations)) AS gap
    FROM state_week_panel here JOIN state_week_panel elsewhere USING (week_start)
    WHERE here.state != elsewhere.state
    GROUP BY ALL
)
SELECT
    ((later.week_start - onset) // 7)::INT AS relative_week,
    count(*) AS onset_count,
    avg(later.gap - base.gap) AS estimate,
    stddev(later.gap - base.gap) / sqrt(count(*)) AS std_error
FROM onsets JOIN gaps base USING (state) JOIN gaps later USING (state)
WHERE base.week_start = onset - 7 AND abs(relative_week) <= 8 AND relative_week != -1
GROUP BY relative_week
