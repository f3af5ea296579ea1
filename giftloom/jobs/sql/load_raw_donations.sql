-- The raw table that the donation export gives.
-- uses: loaded_donations
SELECT * EXCLUDE (file_name, record_no) FROM loaded_donations
