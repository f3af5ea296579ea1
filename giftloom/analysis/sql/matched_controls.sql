-- Each event fundraiser's nearest control, found by ranking all its candidates.
-- uses: funds
SELECT
    treated.fund_id,
    control.fund_id AS control_fund_id,
    (control.date_created - treated.date_created)::INT AS day_gap
FROM (FROM funds WHERE in_event) AS treated
LEFT JOIN (FROM funds WHERE NOT in_event AND date_created IS NOT NULL) AS control
    ON treated.tag = control.tag AND treated.state = control.state
        AND treated.date_created IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY treated.fund_id ORDER BY abs(day_gap), day_gap, control.fund_id
) = 1
