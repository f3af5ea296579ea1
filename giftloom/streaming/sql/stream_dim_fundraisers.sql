-- After the last batch, the stream's dimension is the batch dimension.
-- uses: dim_fundraisers
SELECT * FROM dim_fundraisers
