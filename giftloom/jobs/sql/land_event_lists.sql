-- The size and checksum of each landed list.
-- uses: landed_lists
SELECT
    source_file,
    delivery_id,
    timezone('UTC', modified_time) AS modified_time,
    octet_length(content) AS size_bytes,
    sha256(content) AS sha256
FROM landed_lists
