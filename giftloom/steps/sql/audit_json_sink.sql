-- The number of ids in each loaded list.
-- uses: list_cells
SELECT source_file, count(fund_id) AS row_count FROM list_cells GROUP BY source_file
