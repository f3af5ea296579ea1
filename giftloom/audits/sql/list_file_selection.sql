-- What landing does with each delivered file.
WITH judged AS (
    SELECT
        path, delivery_id,
        octet_length(content) AS size_bytes,
        CASE
            WHEN contains(path, '/') THEN 'nested'
            WHEN NOT (starts_with(path, 'all_') AND contains(path, 'fund_ids')) THEN 'ignored'
            WHEN NOT regexp_matches(path, 'fund_ids(\.csv)?$') THEN 'misnamed'
            WHEN delivery_id < max(delivery_id) OVER (PARTITION BY path) THEN 'replaced'
            ELSE 'landed'
        END AS outcome
    FROM event_list_files
)
SELECT
    *,
    CASE WHEN outcome NOT IN ('nested', 'ignored') THEN
        path.regexp_replace('\.csv$', '').regexp_replace('^all_', '')
            .regexp_replace('_fund_ids$', '')
    END AS event_id
FROM judged
