-- The raw donations, unchanged.
SELECT * FROM raw_donations
