-- The funded ids that the dimension lacks.
-- uses: distinct_keys, dim_fundraisers
SELECT fund_id FROM distinct_keys EXCEPT SELECT fund_id FROM dim_fundraisers
