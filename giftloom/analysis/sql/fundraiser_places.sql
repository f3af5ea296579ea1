-- Each fundraiser's tidy places, and where its organizer is from.
-- uses: dim_fundraisers
WITH tidied AS (
    SELECT
        fund_id,
        [
            city, state,
            regexp_replace(organizer_city, ',[^,]*$', ''),
            regexp_extract(organizer_city, ',([^,]*)$', 1)
        ]
        .list_transform(lambda text: regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
        .list_transform(lambda text:
            translate(text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
        .list_transform(lambda text: if(text IN ('', 'N/A', 'NONE', 'NAN'), NULL, text)) AS places
    FROM dim_fundraisers
), filled AS (
    SELECT
        fund_id,
        places[1] AS city,
        coalesce(places[2], (
            SELECT min(other.places[2]) FROM tidied other WHERE other.places[1] = tidied.places[1]
            HAVING count(DISTINCT other.places[2]) = 1
        )) AS state,
        places[2] IS NULL AS was_missing,
        places[3] AS organizer_city,
        places[4] AS organizer_state
    FROM tidied
)
SELECT
    fund_id, city, state, was_missing AND state IS NOT NULL AS state_filled,
    organizer_city, organizer_state,
    CASE
        WHEN state != organizer_state THEN 'other_state'
        WHEN state = organizer_state THEN if(city = organizer_city, 'same_city', 'same_state')
        ELSE 'unknown'
    END AS organizer_origin
FROM filled
