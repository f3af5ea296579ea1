-- The files of both exports, with the number of fields that their records should have.
SELECT 'donations' AS kind, 13 AS width, * FROM donation_exports
UNION ALL
SELECT 'fundraisers', 15, * FROM fundraiser_exports
