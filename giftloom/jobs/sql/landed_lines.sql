-- The numbered lines of the landed lists. Bytes outside any UTF-8 sequence become U+FFFD.
-- uses: landed_lists
WITH decoded AS (
    SELECT
        source_file,
        regexp_extract_all(hex(content), '[CD].[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}|..')
            .list_transform(lambda bytes: if(length(bytes) = 2 AND bytes >= '80', 'EFBFBD', bytes))
            .array_to_string('').unhex().decode('replace')
            .regexp_split_to_array('\r\n|\r|\n') AS lines
    FROM landed_lists
)
SELECT source_file, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM decoded
