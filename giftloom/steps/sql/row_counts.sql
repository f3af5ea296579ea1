-- The size of each curated table.
-- uses: validation_report
SELECT * FROM validation_report WHERE ends_with(check_name, '_rows')
