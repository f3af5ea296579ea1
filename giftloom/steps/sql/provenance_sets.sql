-- The files behind each link.
-- uses: listed_ids
SELECT event_id, fund_id, list(DISTINCT source_file ORDER BY source_file) AS source_files
FROM listed_ids
GROUP BY ALL
