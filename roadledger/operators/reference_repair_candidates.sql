-- Stored keys at edit distance 1 from each reference that names no parent row.
WITH keys AS (
  SELECT 'people' AS parent_table, person_id AS k FROM people WHERE person_id IS NOT NULL
  UNION SELECT 'vehicles', vin FROM vehicles WHERE vin IS NOT NULL
), refs AS (
  SELECT 'people' AS parent_table, owner_id AS k FROM vehicles
  UNION ALL SELECT 'vehicles', vin FROM registrations
  UNION ALL SELECT 'people', officer_id FROM registrations
  UNION ALL SELECT 'people', owner_id FROM registrations
  UNION ALL SELECT 'vehicles', vin FROM thefts
  UNION ALL SELECT 'people', officer_id FROM thefts
  UNION ALL SELECT 'people', driver_id FROM fines
  UNION ALL SELECT 'people', officer_id FROM fines
  UNION ALL SELECT 'people', driver_id FROM bans
  UNION ALL SELECT 'people', officer_id FROM bans
), missing AS (
  SELECT parent_table, k, count(*) AS uses FROM refs WHERE k <> '' AND (parent_table, k) NOT IN (SELECT (parent_table, k) FROM keys)
  GROUP BY ALL
)
SELECT m.parent_table, m.k AS missing_key, c.k AS candidate, m.uses
FROM missing m JOIN keys c ON m.parent_table = c.parent_table AND abs(length(m.k) - length(c.k)) <= 1 AND levenshtein(m.k, c.k) = 1
