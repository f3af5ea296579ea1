-- The size of each copied list.
-- uses: land_event_lists
SELECT size_bytes FROM land_event_lists
