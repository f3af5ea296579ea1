-- The positions at which a file's header is not the declared one.
-- uses: export_headers(export_files = unmarked_files) AS headers
WITH declared (kind, names) AS (
    VALUES
        ('donations', [
            '__index_0',
            'donation_id', 'amount', 'is_offline', 'is_anonymous', 'created_at', 'name',
            'profile_url', 'verified', 'currencycode', 'fund_id', 'checkout_id', 'date_created'
        ]),
        ('fundraisers', [
            '__index_0', 'fund_id', 'title', 'tag', 'description', 'date_created', 'organizer_name',
            'organizer_city', 'N_donors', 'progress', 'goal', 'url', 'city', 'state', 'length'
        ])
),
positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(header))))::INT AS field_no
    FROM headers JOIN declared USING (kind)
)
SELECT
    kind, file_name, field_no,
    names[field_no] AS expected_name,
    header[field_no] AS found_name,
    CASE
        WHEN found_name IS NULL THEN 'missing'
        WHEN expected_name IS NULL THEN 'extra'
        WHEN list_contains(names, found_name) THEN 'moved'
        ELSE 'renamed'
    END AS issue
FROM positions
WHERE expected_name IS DISTINCT FROM found_name
