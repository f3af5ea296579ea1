-- Each column's absent and rejected shares in the loaded tables and in the newer exports.
-- uses: cleaning_loss_profile() AS loaded
-- uses: cleaning_loss_profile(raw_donations = load_raw_donations,
-- uses:     raw_fundraisers = load_raw_fundraisers) AS incoming
WITH counts AS (
    SELECT
        table_name[5:] AS kind,
        column_name,
        unnest(['absent', 'rejected']) AS outcome,
        unnest([loaded.absent, loaded.rejected]) AS a,
        unnest([incoming.absent, incoming.rejected]) AS b,
        nullif(loaded.row_count, 0) AS m,
        nullif(incoming.row_count, 0) AS n
    FROM loaded JOIN incoming USING (table_name, column_name)
)
SELECT
    kind, column_name, outcome, a / m AS loaded_share, b / n AS incoming_share,
    (b / n - a / m) / nullif(sqrt((a + b) / (m + n) * (m + n - a - b) / m / n), 0) AS z_score,
    coalesce(abs(z_score) > 4, false) AS has_drifted
FROM counts
