-- Model and build year behind each asked plate: found, not_found or ambiguous.
WITH m AS (
  SELECT r.plate, count(*) AS matches, min(v.built_year) AS built_year, min(v.model) AS model
  FROM registrations r JOIN vehicles v ON r.vin = v.vin
  GROUP BY r.plate
)
SELECT l.lookup_id, l.plate,
       CASE WHEN m.matches IS NULL THEN 'not_found' WHEN m.matches = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       CASE WHEN m.matches = 1 THEN m.built_year END AS built_year,
       CASE WHEN m.matches = 1 THEN m.model END AS model
FROM plate_lookups l LEFT JOIN m ON l.plate = m.plate
