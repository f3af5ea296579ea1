-- The launch dates that donations contradict.
-- uses: dim_fundraisers, fact_donations
SELECT
    fund_id,
    date_created,
    count(*) AS donation_count,
    count(*) FILTER (fundraiser_date_created <> date_created) AS inherited_mismatches,
    count(*) FILTER (donation_date < date_created) AS early_donations,
    min(donation_date) AS first_donation_date
FROM dim_fundraisers JOIN fact_donations USING (fund_id)
GROUP BY fund_id, date_created
HAVING inherited_mismatches + early_donations > 0
