-- Each raw donation as the struct `raw`, beside its cleaned columns and numeric index.
-- uses: raw_donations
WITH split AS (
    SELECT
        raw,
        regexp_extract(raw.created_at, :instant_shape, ['day', 'time', 'sign', 'hh', 'mm']) AS part,
        try_cast(part['hh'] AS INT) * 60 + coalesce(try_cast(part['mm'] AS INT), 0)
            AS offset_minutes,
        CASE WHEN offset_minutes <= 18 * 60 THEN
            try_strptime(part['day'] || ' ' || part['time'], '%Y-%m-%d %H:%M:%S')
            - to_minutes(if(part['sign'] = '-', -offset_minutes, offset_minutes))
        END AS instant
    FROM raw_donations AS raw
)
SELECT
    raw,
    try_cast(regexp_extract(raw.__index_0, :decimal_shape, 1) AS BIGINT) AS source_index,
    CASE WHEN lower(raw.donation_id) NOT IN ('', 'nan') THEN raw.donation_id END AS donation_id,
    nullif(regexp_extract(raw.fund_id, '^([0-9]+)(\.0+)?$', 1), '') AS fund_id,
    try_cast(regexp_extract(raw.amount, :double_shape, 1) AS DOUBLE) AS amount,
    instant AS created_at,
    instant::DATE AS donation_date,
    try_cast(regexp_extract(raw.date_created[:10], :date_shape, 1) AS DATE)
        AS fundraiser_date_created,
    CASE lower(raw.is_offline) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_offline,
    CASE lower(raw.is_anonymous) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_anonymous,
    CASE lower(raw.verified) WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
    CASE WHEN lower(raw.currencycode) NOT IN ('', 'nan') THEN raw.currencycode END AS currencycode,
    CASE WHEN lower(raw.profile_url) NOT IN ('', 'nan') THEN raw.profile_url END AS profile_url,
    CASE WHEN lower(raw.name) NOT IN ('', 'nan') THEN raw.name END AS name,
    CASE WHEN lower(raw.checkout_id) NOT IN ('', 'nan') THEN raw.checkout_id END AS checkout_id
FROM split
