-- The ids of the loaded and the delivered lists.
-- uses: valid_id_filter, id_list_scan
SELECT *, 'loaded' AS origin FROM valid_id_filter UNION ALL SELECT *, 'delivered' FROM id_list_scan
