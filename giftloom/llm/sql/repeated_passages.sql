-- What each document keeps when windows of 13 words that a smaller id also has are removed.
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT
        row_no,
        doc_id,
        unnest(range(1, len(words) - 11)) AS first_word,
        unnest([words[i:i + 12] FOR i IN range(1, len(words) - 11)]) AS content
    FROM split
), removed AS (
    SELECT DISTINCT row_no, unnest(range(first_word, first_word + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
