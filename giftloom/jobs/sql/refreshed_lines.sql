-- The loaded list lines, with each landed list in the place of its namesake.
-- uses: landed_lists, landed_lines
SELECT * FROM event_list_lines ANTI JOIN landed_lists USING (source_file)
UNION ALL BY NAME
SELECT * FROM landed_lines
