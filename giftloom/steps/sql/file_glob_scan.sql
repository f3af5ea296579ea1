-- The loaded lists and their lines.
-- uses: list_cells
SELECT source_file, count(*) AS row_count FROM list_cells GROUP BY source_file
