-- The cleaned rows of the donation export, with their file.
-- uses: typed_donations(raw_donations = loaded_donations) AS typed
SELECT raw.file_name, * EXCLUDE (raw, source_index) FROM typed
