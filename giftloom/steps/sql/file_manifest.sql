-- Each export file, less its path.
-- uses: input_manifest
SELECT * EXCLUDE (header) FROM input_manifest WHERE kind <> 'event_list'
