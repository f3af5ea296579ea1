-- The name of each event that has a list.
-- uses: list_cells
SELECT DISTINCT event_id, replace(event_id, '_', ' ') AS event_name FROM list_cells
