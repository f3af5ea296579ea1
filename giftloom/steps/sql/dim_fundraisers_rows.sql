-- One count of the validation report.
-- uses: validation_report
SELECT * FROM validation_report WHERE check_name = 'dim_fundraisers_rows'
