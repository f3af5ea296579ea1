-- The scrapes by numeric row number.
-- uses: typed_fundraisers
SELECT raw.__index_0, source_index, fund_id
FROM typed_fundraisers
ORDER BY source_index, raw.__index_0, fund_id
