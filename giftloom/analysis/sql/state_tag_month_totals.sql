-- Totals for every subset of state, tag and month that occurs.
-- uses: gifts, dim_fundraisers
SELECT
    grouping(state, tag, donation_month)::INT AS rolled_up,
    state, tag, donation_month,
    count(*) AS donation_count,
    count(DISTINCT fund_id) AS fund_count,
    coalesce(sum(usd), 0) AS usd_total
FROM (SELECT *, date_trunc('month', donation_date)::DATE AS donation_month FROM gifts)
LEFT JOIN dim_fundraisers USING (fund_id)
GROUP BY CUBE (state, tag, donation_month)
HAVING donation_count > 0
