-- The runs of row numbers that each raw table lacks.
-- uses: typed_donations, typed_fundraisers
SELECT
    table_name,
    lag(source_index) OVER (PARTITION BY table_name ORDER BY source_index) + 1 AS gap_start,
    source_index - 1 AS gap_end,
    source_index - gap_start AS missing_rows
FROM (
    SELECT 'raw_donations' AS table_name, source_index FROM typed_donations
    UNION
    SELECT 'raw_fundraisers', source_index FROM typed_fundraisers
)
WHERE source_index >= 0
QUALIFY missing_rows > 0
