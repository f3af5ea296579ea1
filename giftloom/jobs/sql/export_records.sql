-- Every record of every export file, the header as number 0, built up field by field.
-- uses: export_files
WITH tokenized AS (
    SELECT kind, width, file_name,
        regexp_extract_all(content, '("(?:[^"]|"")*"?)?[^,\n]*[,\n]?')
            .list_filter(lambda token: token <> '') AS tokens
    FROM export_files
),
tokens AS (
    SELECT kind, width, file_name, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM tokenized
),
fields AS (
    SELECT
        *,
        regexp_full_match(token, '"(?:[^"]|"")*') AS is_open,
        if(is_open, '', regexp_extract(token, '(,|\r?\n)$')) AS ending,
        token[:length(token) - length(ending)] AS field,
        if(
            field[1] = '"',
            replace(if(is_open, field[2:], field[2:-2]), '""', '"'),
            field
        ) AS value
    FROM tokens
),
lined AS (
    SELECT *, count(*) FILTER (ending LIKE '%' || chr(10)) OVER (
        PARTITION BY kind, file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line_no
    FROM fields
),
records AS (
    SELECT
        kind, width, file_name, line_no,
        string_agg(if(ending = ',', token, field), '' ORDER BY place) AS raw_record,
        list(value ORDER BY place) || if(arg_max(ending, place) = ',', [''], []) AS fields,
        bool_or(is_open) AS is_open
    FROM lined
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY kind, file_name ORDER BY line_no) - 1 AS record_no,
    CASE
        WHEN is_open THEN 'open_quote'
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN len(fields) > width THEN 'too_many_fields'
    END AS reason
FROM records
WHERE raw_record <> ''
