-- One link for each list line that gives an id, repeats included.
-- uses: list_cells
SELECT source_file, line_no, event_id, fund_id FROM list_cells WHERE fund_id IS NOT NULL
