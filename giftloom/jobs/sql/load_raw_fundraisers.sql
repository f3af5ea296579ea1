-- The raw table that the fundraiser export gives.
-- uses: accepted_records
SELECT
    field[1] AS __index_0, field[2] AS fund_id, field[3] AS title, field[4] AS tag,
    field[5] AS description, field[6] AS date_created, field[7] AS organizer_name,
    field[8] AS organizer_city, field[9] AS n_donors, field[10] AS progress, field[11] AS goal,
    field[12] AS url, field[13] AS city, field[14] AS state, field[15] AS length
FROM accepted_records
WHERE kind = 'fundraisers'
