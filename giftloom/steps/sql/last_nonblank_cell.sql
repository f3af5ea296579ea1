-- The candidate cell of every list line.
-- uses: list_cells
SELECT source_file, line_no, coalesce(cell, '') AS cell FROM list_cells
