-- How many of each event's ids the other tables know.
-- uses: event_membership, fundraiser_text, fact_donations
SELECT
    event_id,
    count(*) AS listed_funds,
    count(page.fund_id) AS with_fundraiser,
    count(page.description) AS with_description,
    count(funded.fund_id) AS with_donations,
    count(*) FILTER (page.fund_id IS NULL AND funded.fund_id IS NULL) AS unknown_funds,
    with_fundraiser / listed_funds AS coverage
FROM event_membership
LEFT JOIN fundraiser_text AS page USING (fund_id)
LEFT JOIN (SELECT DISTINCT fund_id FROM fact_donations) AS funded USING (fund_id)
GROUP BY event_id
