-- Each fundraiser's page with the number of events that list it.
-- uses: fundraiser_pages, event_membership
SELECT * EXCLUDE (events), coalesce(events, 0) AS event_count, events IS NOT NULL AS in_event
FROM fundraiser_pages
LEFT JOIN (SELECT fund_id, count(*) AS events FROM event_membership GROUP BY ALL) USING (fund_id)
