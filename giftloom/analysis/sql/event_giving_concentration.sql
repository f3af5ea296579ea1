-- The Gini coefficient, straight from its definition, and the top decile's share.
-- uses: gifts, event_membership, dim_fundraisers
WITH members AS (
    SELECT event_id, coalesce(sum(usd) FILTER (usd > 0), 0) AS total
    FROM event_membership SEMI JOIN dim_fundraisers USING (fund_id) LEFT JOIN gifts USING (fund_id)
    GROUP BY event_id, fund_id
),
events AS (
    SELECT
        event_id,
        count(*) AS member_count,
        count(*) FILTER (total = 0) AS unfunded_count,
        sum(total) AS usd_total,
        list(total ORDER BY total DESC) AS totals
    FROM members
    GROUP BY event_id
)
SELECT
    * EXCLUDE (totals),
    list_sum([list_sum([abs(x - y) FOR y IN totals]) FOR x IN totals])
        / nullif(2 * member_count * usd_total, 0) AS gini,
    list_sum(totals[:(member_count + 9) // 10]) / nullif(usd_total, 0) AS top_decile_share
FROM events
