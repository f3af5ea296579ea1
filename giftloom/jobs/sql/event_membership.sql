-- The links between events and fundraisers, with the files behind each.
-- uses: list_cells
SELECT
    event_id,
    replace(event_id, '_', ' ') AS event_name,
    fund_id,
    string_agg(DISTINCT source_file, ';' ORDER BY source_file) AS source_files
FROM list_cells
WHERE fund_id IS NOT NULL
GROUP BY event_id, fund_id
