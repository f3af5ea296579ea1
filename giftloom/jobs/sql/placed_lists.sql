-- The lists of a folder in which every delivery has overwritten the earlier ones.
SELECT path AS source_file, arg_max(content, delivery_id) AS content
FROM event_list_files
WHERE starts_with(path, 'all_') AND contains(path, 'fund_ids') AND NOT contains(path, '/')
GROUP BY path
