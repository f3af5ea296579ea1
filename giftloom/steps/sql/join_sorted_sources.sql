-- The lists of each event.
-- uses: list_cells
SELECT event_id, string_agg(DISTINCT source_file, ';' ORDER BY source_file) AS source_files
FROM list_cells
GROUP BY event_id
