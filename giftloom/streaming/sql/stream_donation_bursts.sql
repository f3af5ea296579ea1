-- Each fundraiser's runs of donations that are at most 30 minutes apart.
-- uses: gifts
WITH spaced AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY fund_id ORDER BY created_at) AS pause
    FROM gifts
    WHERE fund_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY fund_id ORDER BY created_at)
            AS burst_no
    FROM spaced
)
SELECT
    fund_id,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS donation_count,
    coalesce(sum(usd), 0) AS usd_total
FROM numbered
GROUP BY fund_id, burst_no
