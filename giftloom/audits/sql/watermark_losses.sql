-- The gifts that lie more than each delay behind the latest time exported before them.
-- uses: typed_donations
WITH timed AS (
    SELECT
        CASE WHEN currencycode = 'USD' AND isfinite(amount) THEN amount END AS usd,
        epoch(max(created_at) OVER earlier) - epoch(created_at) AS seconds_late
    FROM typed_donations
    WHERE source_index IS NOT NULL AND created_at IS NOT NULL
    WINDOW earlier AS (ORDER BY source_index RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT
    delay_hours,
    count(seconds_late) AS late_donations,
    late_donations / (SELECT nullif(count(*), 0) FROM timed) AS late_share,
    coalesce(sum(usd), 0) AS late_usd
FROM (SELECT unnest([0, 1, 24, 168, 720, 8760]) AS delay_hours)
LEFT JOIN timed ON seconds_late > delay_hours * 3600
GROUP BY delay_hours
