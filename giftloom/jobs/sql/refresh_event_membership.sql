-- The links before and after the landed lists replace their namesakes.
-- uses: event_membership, event_membership(event_list_lines = refreshed_lines) AS refreshed
SELECT
    event_id,
    fund_id,
    stored.source_files AS old_source_files,
    refreshed.source_files AS new_source_files,
    CASE
        WHEN old_source_files IS NULL THEN 'added'
        WHEN new_source_files IS NULL THEN 'removed'
        WHEN old_source_files = new_source_files THEN 'unchanged'
        ELSE 'sources_changed'
    END AS change_type
FROM event_membership AS stored FULL JOIN refreshed USING (event_id, fund_id)
