-- The cleaned fund ids with several raw rows.
-- uses: typed_fundraisers
SELECT fund_id, count(*) AS row_count FROM typed_fundraisers GROUP BY fund_id HAVING row_count > 1
