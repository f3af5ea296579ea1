-- The last delivery of each properly named list.
SELECT path AS source_file, delivery_id, modified_time, content
FROM event_list_files
WHERE regexp_full_match(path, 'all_[^/]*fund_ids(\.csv)?')
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY path)
