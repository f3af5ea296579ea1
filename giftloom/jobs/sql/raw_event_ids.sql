-- Every id on a landed list.
-- uses: list_cells(event_list_lines = landed_lines) AS landed_cells
SELECT source_file, fund_id FROM landed_cells WHERE fund_id IS NOT NULL
