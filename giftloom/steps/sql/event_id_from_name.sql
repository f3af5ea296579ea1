-- The event of each loaded list.
-- uses: list_cells
SELECT DISTINCT source_file, event_id FROM list_cells
