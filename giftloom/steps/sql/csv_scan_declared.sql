-- The accepted donation records with their place in their file.
-- uses: loaded_donations
SELECT * FROM loaded_donations
