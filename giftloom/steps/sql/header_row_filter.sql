-- The candidate cells of the lines that are neither blank nor a header.
-- uses: list_cells
SELECT source_file, line_no, cell FROM list_cells WHERE cell IS NOT NULL AND NOT is_header
