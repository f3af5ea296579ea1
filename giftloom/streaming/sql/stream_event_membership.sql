-- The bridge over the lists in force after the last delivery.
-- uses: event_membership(event_list_lines = landed_lines) AS landed_links
SELECT * FROM landed_links
