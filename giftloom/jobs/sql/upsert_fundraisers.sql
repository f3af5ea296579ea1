-- The fundraisers after the newer export is merged in.
-- uses: fundraiser_pages, fundraiser_pages(raw_fundraisers = load_raw_fundraisers) AS incoming
WITH compared AS (
    SELECT incoming.*, stored.fund_id IS NULL AS is_new, list_filter([
        if(stored.city IS DISTINCT FROM incoming.city, 'city', NULL),
        if(stored.date_created IS DISTINCT FROM incoming.date_created, 'date_created', NULL),
        if(stored.description IS DISTINCT FROM incoming.description, 'description', NULL),
        if(stored.goal IS DISTINCT FROM incoming.goal, 'goal', NULL),
        if(stored.length IS DISTINCT FROM incoming.length, 'length', NULL),
        if(stored.n_donors IS DISTINCT FROM incoming.n_donors, 'n_donors', NULL),
        if(stored.organizer_city IS DISTINCT FROM incoming.organizer_city, 'organizer_city', NULL),
        if(stored.organizer_name IS DISTINCT FROM incoming.organizer_name, 'organizer_name', NULL),
        if(stored.progress IS DISTINCT FROM incoming.progress, 'progress', NULL),
        if(stored.state IS DISTINCT FROM incoming.state, 'state', NULL),
        if(stored.tag IS DISTINCT FROM incoming.tag, 'tag', NULL),
        if(stored.title IS DISTINCT FROM incoming.title, 'title', NULL),
        if(stored.url IS DISTINCT FROM incoming.url, 'url', NULL)
    ], lambda name: name IS NOT NULL) AS differences
    FROM incoming LEFT JOIN fundraiser_pages AS stored ON stored.fund_id = incoming.fund_id
)
SELECT
    * EXCLUDE (is_new, differences),
    if(is_new, 'inserted', if(differences = [], 'unchanged', 'updated')) AS change_type,
    if(is_new, [], differences) AS changed_columns
FROM compared
UNION ALL
SELECT *, 'kept', [] FROM fundraiser_pages ANTI JOIN incoming USING (fund_id)
