-- The nulls in each column of the fact table.
-- uses: fact_donations
SELECT
    'donations_missing_' || column_name AS check_name,
    (SELECT count(*) FROM fact_donations) - filled AS check_value
FROM (SELECT count(COLUMNS(*)) FROM fact_donations) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
