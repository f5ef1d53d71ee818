SELECT ds, false AS is_future FROM item_days
UNION ALL
SELECT latest + unnest(range(1, 901))::INT, true
FROM (SELECT max(ds) AS latest FROM item_days)
WHERE latest IS NOT NULL
