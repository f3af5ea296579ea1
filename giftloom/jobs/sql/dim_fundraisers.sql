-- The analytic columns of each fundraiser.
-- uses: fundraiser_pages
SELECT fund_id, date_created, n_donors, progress, goal, tag, organizer_city, city, state
FROM fundraiser_pages
