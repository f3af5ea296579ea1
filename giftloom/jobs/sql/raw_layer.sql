-- What became of each input file in the raw stage.
-- uses: export_files, export_records, landed_lists, raw_event_ids
SELECT
    kind AS table_name,
    file_name AS source_file,
    if(count(reason) > 0, 'refused', 'loaded') AS status,
    if(count(reason) > 0, 0, count(record_no)) AS row_count
FROM export_files
LEFT JOIN (FROM export_records WHERE record_no > 0 OR is_open) USING (kind, file_name)
GROUP BY kind, file_name
UNION ALL
SELECT 'event_fund_ids_raw', source_file, 'loaded', count(fund_id)
FROM landed_lists LEFT JOIN raw_event_ids USING (source_file)
GROUP BY source_file
