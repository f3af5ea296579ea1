-- The rows of the donation export, bound by each file's own header.
-- uses: export_records(export_files = unmarked_files) AS unmarked_records
WITH headed AS (
    SELECT
        file_name, record_no, is_open,
        fields.list_transform(lambda value: nullif(value, '')) AS field,
        list_transform(
            first_value(fields) OVER (PARTITION BY file_name ORDER BY record_no),
            lambda name:
                if(name = '', '__index_0', if(strlen(name) = length(name), lower(name), name))
        ) AS header
    FROM unmarked_records
    WHERE kind = 'donations'
)
SELECT
    file_name,
    field[list_position(header, '__index_0')] AS __index_0,
    field[list_position(header, 'donation_id')] AS donation_id,
    field[list_position(header, 'amount')] AS amount,
    field[list_position(header, 'is_offline')] AS is_offline,
    field[list_position(header, 'is_anonymous')] AS is_anonymous,
    field[list_position(header, 'created_at')] AS created_at,
    field[list_position(header, 'name')] AS name,
    field[list_position(header, 'profile_url')] AS profile_url,
    field[list_position(header, 'verified')] AS verified,
    field[list_position(header, 'currencycode')] AS currencycode,
    field[list_position(header, 'fund_id')] AS fund_id,
    field[list_position(header, 'checkout_id')] AS checkout_id,
    field[list_position(header, 'date_created')] AS date_created
FROM headed
WHERE record_no > 0
QUALIFY NOT bool_or(is_open OR len(field) <> len(header)) OVER (PARTITION BY file_name)
