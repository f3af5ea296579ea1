-- The raw fundraisers, unchanged.
SELECT * FROM raw_fundraisers
