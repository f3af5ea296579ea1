-- The runs of scrapes in which a fundraiser's figures stay the same.
-- uses: typed_fundraisers
WITH runs AS (
    SELECT
        *,
        copy_no
        - row_number() OVER (PARTITION BY fund_id, n_donors, progress, goal ORDER BY copy_no)
            AS run
    FROM typed_fundraisers
    WHERE fund_id IS NOT NULL
)
SELECT
    fund_id,
    row_number() OVER (PARTITION BY fund_id ORDER BY min(copy_no)) AS version_no,
    first(source_index ORDER BY copy_no) AS first_index,
    count(*) AS scrape_count,
    n_donors, progress, goal,
    version_no = count(*) OVER (PARTITION BY fund_id) AS is_latest
FROM runs
GROUP BY fund_id, n_donors, progress, goal, run
