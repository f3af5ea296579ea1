-- The ids of the loaded lists.
-- uses: listed_ids
SELECT source_file, line_no, fund_id FROM listed_ids
