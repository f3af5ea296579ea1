-- Each delivered file's time as ISO 8601 text.
SELECT
    path,
    delivery_id,
    replace(strftime(timezone('UTC', modified_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS modified_time
FROM event_list_files
