-- The winning raw row of each fundraiser.
-- uses: typed_fundraisers
SELECT raw.* REPLACE (scrape.fund_id AS fund_id), source_index
FROM typed_fundraisers AS scrape
WHERE scrape.fund_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scrape.fund_id
    ORDER BY
        source_index, raw.date_created, raw.n_donors, raw.progress, raw.goal, raw.tag,
        raw.organizer_city, raw.city, raw.state,
        raw.title, raw.description, raw.length, raw.url, raw.organizer_name, raw.__index_0
) = 1
