-- Themed keyword counts over each title and description.
-- uses: fundraiser_text
WITH words AS (
    SELECT
        fund_id,
        lower(unnest(regexp_extract_all(concat(title, ' ', description), '[\pL\pM]+'))) AS word
    FROM fundraiser_text
)
SELECT
    fund_id,
    count(word) AS word_count,
    count(*) FILTER (
        word IN ('hurricane', 'flood', 'fire', 'wildfire', 'tornado', 'earthquake', 'storm')
    ) AS disaster_words,
    count(*) FILTER (word IN ('lost', 'destroyed', 'damage')) AS loss_words,
    count(*) FILTER (word IN ('family', 'children', 'kids', 'mother', 'father')) AS family_words,
    count(*) FILTER (word IN ('insurance', 'uninsured')) AS insurance_words,
    count(*) FILTER (word IN ('pray', 'prayers')) AS faith_words,
    count(*) FILTER (word IN ('thank', 'grateful')) AS thanks_words
FROM fundraiser_text LEFT JOIN words USING (fund_id)
GROUP BY fund_id
