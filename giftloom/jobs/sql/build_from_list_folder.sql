-- The ids per list, links per event and quality counts of a build from lists that lie in place.
-- uses: placed_lists
-- uses: list_cells(event_list_lines = landed_lines, landed_lists = placed_lists) AS cells
-- uses: full_refresh(landed_lists = placed_lists) AS checks
SELECT 'lists' AS stage, source_file AS item, count(fund_id) AS item_count
FROM placed_lists LEFT JOIN cells USING (source_file)
GROUP BY source_file
UNION ALL
SELECT 'events', event_id, count(DISTINCT fund_id) FROM cells WHERE fund_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'validate', check_name, check_value FROM checks
