-- Every raw donation, cleaned.
-- uses: typed_donations
SELECT * EXCLUDE (raw, source_index) FROM typed_donations
