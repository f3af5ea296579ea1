-- Where each list names each id.
-- uses: listed_ids
SELECT fund_id, source_file, min(line_no) AS first_line_no, count(*) AS mentions
FROM listed_ids
GROUP BY ALL
