-- The descriptions that have capitals or another length than stated.
-- uses: fundraiser_text
SELECT
    fund_id,
    length AS stated_length,
    coalesce(length(description), 0) AS actual_length,
    coalesce(stated_length <> actual_length, false) AS length_differs,
    coalesce(regexp_matches(description, '\p{Lu}'), false) AS has_upper_case
FROM fundraiser_text
WHERE length_differs OR has_upper_case
