-- The quality counts of a build from the delivered files.
-- uses: validation_report(raw_donations = load_raw_donations,
-- uses:     raw_fundraisers = load_raw_fundraisers, event_list_lines = landed_lines) AS rebuilt
SELECT * FROM rebuilt
