-- Every value of both raw tables, with what cleaning makes of it.
-- uses: typed_donations, typed_fundraisers
WITH checked AS (
    SELECT 'raw_donations' AS table_name, to_json(raw) AS raw, MAP {
        '__index_0': source_index IS NOT NULL,
        'fund_id': fund_id IS NOT NULL,
        'amount': coalesce(isfinite(amount), false),
        'created_at': created_at IS NOT NULL,
        'date_created': fundraiser_date_created IS NOT NULL,
        'is_offline': is_offline IS NOT NULL,
        'is_anonymous': is_anonymous IS NOT NULL,
        'verified': verified IS NOT NULL
    } AS is_usable
    FROM typed_donations
    UNION ALL
    SELECT 'raw_fundraisers', to_json(raw), MAP {
        '__index_0': source_index IS NOT NULL,
        'fund_id': fund_id IS NOT NULL,
        'date_created': date_created IS NOT NULL,
        'n_donors': n_donors IS NOT NULL,
        'progress': coalesce(isfinite(progress), false),
        'goal': coalesce(isfinite(goal), false),
        'length': length IS NOT NULL
    }
    FROM typed_fundraisers
)
SELECT
    table_name,
    column_name,
    json_extract_string(raw, column_name) AS value,
    CASE
        WHEN coalesce(lower(value), '') IN ('', 'nan') THEN 'absent'
        WHEN NOT is_usable[column_name] THEN 'rejected'
        ELSE 'usable'
    END AS outcome
FROM (SELECT *, unnest(json_keys(raw)) AS column_name FROM checked)
