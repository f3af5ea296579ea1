-- Each line of each list with its last filled cell, and the id in that cell if it holds one.
-- uses: event_list_lines
WITH cells AS (
    SELECT
        source_file,
        line_no,
        regexp_extract_all(line, '"(?:[^"]|"")*"?[^,]*|[^,]+')
            .list_transform(lambda cell: if(
                cell[1] = '"',
                cell.regexp_replace('^"((?:[^"]|"")*)"?', '\1').replace('""', '"'),
                cell
            ))
            .list_transform(lambda cell: regexp_replace(
                cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
            ))
            .list_filter(lambda cell: cell <> '')[-1] AS cell
    FROM event_list_lines
    WHERE starts_with(source_file, 'all_') AND contains(source_file, 'fund_ids')
)
SELECT
    *,
    coalesce(line_no = 1 AND cell IN ('0', 'fund_id', 'fund_ids'), false) AS is_header,
    if(is_header, NULL, nullif(regexp_extract(cell, '^(\p{Nd}+)(\.0+)?$', 1), '')) AS fund_id,
    source_file.regexp_replace('\.csv$', '').regexp_replace('^all_', '')
        .regexp_replace('_fund_ids$', '') AS event_id
FROM cells
