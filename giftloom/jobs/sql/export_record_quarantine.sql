-- The malformed data records of both exports.
-- uses: export_records
SELECT kind, file_name, record_no, reason, len(fields)::INT AS field_count, raw_record
FROM export_records
WHERE record_no > 0 AND reason IS NOT NULL
