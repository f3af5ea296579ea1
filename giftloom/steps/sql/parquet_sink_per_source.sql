-- The ids after the landed lists replace their namesakes.
-- uses: valid_id_filter(event_list_lines = refreshed_lines) AS refreshed
SELECT * FROM refreshed
