-- The ids of the delivered lists.
-- uses: valid_id_filter(event_list_lines = landed_lines) AS delivered
SELECT * FROM delivered
