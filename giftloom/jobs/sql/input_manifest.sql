-- Every input file, less its path.
-- uses: export_headers, landed_lists
SELECT
    kind,
    file_name AS name,
    size_bytes,
    replace(strftime(timezone('UTC', modified_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS modified_time,
    header
FROM export_headers
UNION ALL
SELECT 'event_list', source_file, octet_length(content), NULL, NULL FROM landed_lists
