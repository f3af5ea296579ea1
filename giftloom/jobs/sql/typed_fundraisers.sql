-- Each raw fundraiser row as the struct `raw`, beside its cleaned columns and its winning order.
-- uses: raw_fundraisers
SELECT
    raw,
    try_cast(regexp_extract(raw.__index_0, :decimal_shape, 1) AS BIGINT) AS source_index,
    nullif(regexp_extract(raw.fund_id, '^([0-9]+)(\.0+)?$', 1), '') AS fund_id,
    try_cast(regexp_extract(raw.date_created[:10], :date_shape, 1) AS DATE) AS date_created,
    try_cast(regexp_extract(raw.n_donors, :decimal_shape, 1) AS BIGINT) AS n_donors,
    try_cast(regexp_extract(raw.progress, :double_shape, 1) AS DOUBLE) AS progress,
    try_cast(regexp_extract(raw.goal, :double_shape, 1) AS DOUBLE) AS goal,
    CASE WHEN lower(raw.tag) NOT IN ('', 'nan') THEN raw.tag END AS tag,
    CASE WHEN lower(raw.organizer_city) NOT IN ('', 'nan') THEN raw.organizer_city END
        AS organizer_city,
    CASE WHEN lower(raw.city) NOT IN ('', 'nan') THEN raw.city END AS city,
    CASE WHEN lower(raw.state) NOT IN ('', 'nan') THEN raw.state END AS state,
    CASE WHEN lower(raw.title) NOT IN ('', 'nan') THEN raw.title END AS title,
    CASE WHEN lower(raw.description) NOT IN ('', 'nan') THEN raw.description END AS description,
    try_cast(regexp_extract(raw.length, :decimal_shape, 1) AS BIGINT) AS length,
    CASE WHEN lower(raw.url) NOT IN ('', 'nan') THEN raw.url END AS url,
    CASE WHEN lower(raw.organizer_name) NOT IN ('', 'nan') THEN raw.organizer_name END
        AS organizer_name,
    row_number() OVER (
        PARTITION BY nullif(regexp_extract(raw.fund_id, '^([0-9]+)(\.0+)?$', 1), '')
        ORDER BY
            source_index, raw.date_created, raw.n_donors, raw.progress, raw.goal, raw.tag,
            raw.organizer_city, raw.city, raw.state,
            raw.title, raw.description, raw.length, raw.url, raw.organizer_name
    ) AS copy_no
FROM raw_fundraisers AS raw
