-- The raw fundraiser rows that don't win, and how they differ from the winner.
-- uses: typed_fundraisers, fundraiser_pages
SELECT
    dropped.fund_id,
    source_index,
    'later_copy' AS reason,
    NULL AS rejected_id,
    copy_no,
    list_filter([
        if(dropped.city IS DISTINCT FROM kept.city, 'city', NULL),
        if(dropped.date_created IS DISTINCT FROM kept.date_created, 'date_created', NULL),
        if(dropped.description IS DISTINCT FROM kept.description, 'description', NULL),
        if(dropped.goal IS DISTINCT FROM kept.goal, 'goal', NULL),
        if(dropped.length IS DISTINCT FROM kept.length, 'length', NULL),
        if(dropped.n_donors IS DISTINCT FROM kept.n_donors, 'n_donors', NULL),
        if(dropped.organizer_city IS DISTINCT FROM kept.organizer_city, 'organizer_city', NULL),
        if(dropped.organizer_name IS DISTINCT FROM kept.organizer_name, 'organizer_name', NULL),
        if(dropped.progress IS DISTINCT FROM kept.progress, 'progress', NULL),
        if(dropped.state IS DISTINCT FROM kept.state, 'state', NULL),
        if(dropped.tag IS DISTINCT FROM kept.tag, 'tag', NULL),
        if(dropped.title IS DISTINCT FROM kept.title, 'title', NULL),
        if(dropped.url IS DISTINCT FROM kept.url, 'url', NULL)
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM typed_fundraisers AS dropped JOIN fundraiser_pages AS kept USING (fund_id)
WHERE copy_no > 1
UNION ALL
SELECT NULL, source_index, 'no_key', raw.fund_id, NULL, NULL
FROM typed_fundraisers
WHERE fund_id IS NULL
