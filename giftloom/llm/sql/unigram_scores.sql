-- Each document's log10 probability by the word counts of four fifths of the documents.
WITH tokens AS (
    SELECT
        doc_id,
        list_contains($held_out_ids, doc_id) AS held_out,
        -- No word is empty, so the empty string can stand for the end.
        unnest(
            coalesce(text, '')
                .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                .regexp_extract_all('[^\x20\x09-\x0D]+').list_append('')
        ) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
