-- Each export file with the names on its first line.
-- uses: export_files, export_records
SELECT
    kind, file_name, modified_time,
    strlen(content) AS size_bytes,
    coalesce(fields.list_transform(lambda name: if(name = '', '__index_0', name)), []) AS header
FROM export_files
LEFT JOIN (FROM export_records WHERE line_no = 0) USING (kind, file_name)
