-- The landed lists in name order.
-- uses: land_event_lists
SELECT source_file, size_bytes FROM land_event_lists ORDER BY source_file
