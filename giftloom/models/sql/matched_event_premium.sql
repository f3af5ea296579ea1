-- The mean log gain of event fundraisers over their controls, by tag and overall.
-- uses: matched_controls, fundraiser_mart
WITH matched AS (
    SELECT
        unnest([treated.tag, NULL]) AS tag,
        control_fund_id,
        day_gap,
        ln(1 + greatest(treated.usd_total, 0)) - ln(1 + greatest(control.usd_total, 0)) AS gain
    FROM matched_controls
    JOIN fundraiser_mart AS treated USING (fund_id)
    JOIN fundraiser_mart AS control ON control.fund_id = control_fund_id
), clusters AS (
    SELECT tag, count(*) AS n, sum(abs(day_gap)) AS gaps, sum(gain) AS gains, sum(residual) AS score
    FROM (SELECT *, gain - avg(gain) OVER (PARTITION BY tag) AS residual FROM matched)
    GROUP BY tag, control_fund_id
)
SELECT
    tag,
    sum(n)::BIGINT AS matched_funds,
    count(*) AS control_funds,
    sum(gaps) / sum(n) AS mean_day_gap,
    sum(gains) / sum(n) AS estimate,
    CASE WHEN count(*) > 1 THEN sqrt(sum(score * score)) / sum(n) END AS std_error
FROM clusters
GROUP BY tag
