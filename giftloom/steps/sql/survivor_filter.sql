-- Each fundraiser's surviving row number and dropped rows.
-- uses: typed_fundraisers
SELECT fund_id, first(source_index ORDER BY copy_no) AS kept_index, max(copy_no) - 1 AS dropped_rows
FROM typed_fundraisers
WHERE fund_id IS NOT NULL
GROUP BY fund_id
