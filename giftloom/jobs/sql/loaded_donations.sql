-- The rows of the donation export, bound by position, with their file.
-- uses: accepted_records
SELECT
    file_name, record_no, field[1] AS __index_0, field[2] AS donation_id, field[3] AS amount,
    field[4] AS is_offline, field[5] AS is_anonymous, field[6] AS created_at, field[7] AS name,
    field[8] AS profile_url, field[9] AS verified, field[10] AS currencycode, field[11] AS fund_id,
    field[12] AS checkout_id, field[13] AS date_created
FROM accepted_records
WHERE kind = 'donations'
