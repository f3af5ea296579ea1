-- The quality counts over rows that are cleaned but not yet reduced.
-- uses: validation_report(fundraiser_pages = typed_fundraisers,
-- uses:     event_membership = listed_ids) AS unreduced
SELECT * FROM unreduced
