-- Each raw column's values by what cleaning makes of them.
-- uses: raw_values
SELECT
    table_name,
    column_name,
    count(outcome) AS row_count,
    count(*) FILTER (outcome = 'absent') AS absent,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'usable') AS usable
FROM (
    SELECT 'raw_donations' AS table_name, column_name FROM (DESCRIBE raw_donations)
    UNION ALL
    SELECT 'raw_fundraisers', column_name FROM (DESCRIBE raw_fundraisers)
)
LEFT JOIN raw_values USING (table_name, column_name)
GROUP BY table_name, column_name
