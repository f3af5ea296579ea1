-- The different headers of each export.
-- uses: export_headers
SELECT kind, header, count(*) AS row_count FROM export_headers GROUP BY ALL
