-- The ten words most over-represented in each event's stories.
-- uses: fundraiser_text, event_membership
WITH stories AS (
    SELECT fund_id, description, count(*) OVER () AS n
    FROM fundraiser_text
    WHERE description IS NOT NULL
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS all_funds
    FROM (
        -- A capital sigma at the end of a word has a lower case of its own.
        SELECT DISTINCT fund_id, lower(regexp_replace(run, '(.)Σ$', '\1ς')) AS word
        FROM (
            SELECT fund_id, unnest(regexp_extract_all(description, '[\pL\pM]+')) AS run FROM stories
        )
    )
),
members AS (
    SELECT event_id, fund_id, n, count(*) OVER (PARTITION BY event_id) AS m
    FROM event_membership JOIN stories USING (fund_id)
),
counts AS (
    SELECT event_id, word, all_funds, n, m, count(*) AS event_funds
    FROM members JOIN words USING (fund_id)
    GROUP BY ALL
)
SELECT
    event_id,
    (row_number() OVER (PARTITION BY event_id ORDER BY all_funds * m - event_funds * n, word))::INT
        AS place,
    word, event_funds, all_funds,
    event_funds / m - all_funds / n AS score
FROM counts
WHERE event_funds * n > all_funds * m
QUALIFY place <= 10
