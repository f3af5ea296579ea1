-- The rejected values by format.
-- uses: raw_values
SELECT
    table_name,
    column_name,
    value.regexp_replace('[A-Za-z]+', 'a', 'g').regexp_replace('[0-9]+', '9', 'g') AS shape,
    count(*) AS value_count,
    count(DISTINCT value) AS distinct_values,
    min(value) AS example
FROM raw_values
WHERE outcome = 'rejected'
GROUP BY ALL
