-- The table sizes and quality counts of a finished build.
-- uses: load_raw_donations, load_raw_fundraisers, raw_event_ids, full_refresh
SELECT 'raw' AS stage, 'donations' AS item, count(*) AS item_count FROM load_raw_donations
UNION ALL SELECT 'raw', 'fundraisers', count(*) FROM load_raw_fundraisers
UNION ALL SELECT 'raw', 'event_fund_ids', count(*) FROM raw_event_ids
UNION ALL SELECT 'curated', check_name[:-6], check_value FROM full_refresh
    WHERE check_name LIKE '%rows'
UNION ALL SELECT 'validate', check_name, check_value FROM full_refresh
