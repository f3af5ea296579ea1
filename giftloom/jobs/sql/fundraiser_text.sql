-- The long and sensitive columns of each fundraiser.
-- uses: fundraiser_pages
SELECT fund_id, title, description, length, url, organizer_name FROM fundraiser_pages
