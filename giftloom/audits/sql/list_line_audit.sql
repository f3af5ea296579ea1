-- Each list's lines by class.
-- uses: list_cells
SELECT
    source_file,
    count(*) AS line_count,
    count(*) FILTER (cell IS NULL) AS blank_lines,
    count(*) FILTER (is_header) AS header_lines,
    count(*) FILTER (fund_id = cell) AS plain_ids,
    count(*) FILTER (fund_id <> cell) AS repaired_ids,
    line_count - blank_lines - header_lines - plain_ids - repaired_ids AS rejected_lines,
    count(DISTINCT fund_id) AS distinct_ids,
    count(DISTINCT fund_id) FILTER (strlen(fund_id) > length(fund_id)) AS non_ascii_ids
FROM list_cells
GROUP BY source_file
