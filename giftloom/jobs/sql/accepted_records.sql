-- The data records of the files that have no malformed one, with empty fields as null.
-- uses: export_records
SELECT kind, file_name, record_no, fields.list_transform(lambda value: nullif(value, '')) AS field
FROM export_records
WHERE record_no > 0
QUALIFY count(reason) OVER (PARTITION BY kind, file_name) = 0
