-- The five quality counts that concern donations.
-- uses: validation_report
SELECT * FROM validation_report WHERE contains(check_name, 'donation')
