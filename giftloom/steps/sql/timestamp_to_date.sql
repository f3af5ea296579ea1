-- Donations by the date they were written with and their UTC date.
-- uses: typed_donations
SELECT
    try_cast(regexp_extract(raw.created_at[:10], :date_shape, 1) AS DATE) AS written_date,
    donation_date,
    count(*) AS row_count
FROM typed_donations
GROUP BY ALL
