-- The export files without their byte-order marks.
-- uses: export_files
SELECT * REPLACE (regexp_replace(content, '^\x{FEFF}', '') AS content) FROM export_files
