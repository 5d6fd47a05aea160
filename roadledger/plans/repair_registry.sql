-- Every value that a correction changes, with the row's key before it.
WITH failing AS (
  SELECT vin, upper(regexp_replace(vin, '[ \t\r\n]', '', 'g')) AS tidy FROM vehicles
  WHERE NOT regexp_full_match(vin, '[0-9][A-Z0-9]{10}[0-9]{6}')
), tidied AS (
  SELECT vin, tidy AS new_vin FROM failing
  WHERE regexp_full_match(tidy, '[0-9][A-Z0-9]{10}[0-9]{6}') AND tidy NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
    AND (SELECT count(*) FROM failing f WHERE f.tidy = failing.tidy) = 1
), lost AS (
  SELECT vin FROM (SELECT vin FROM registrations UNION SELECT vin FROM thefts)
  WHERE regexp_full_match(vin, '[0-9][A-Z0-9]{10}[0-9]{6}')
    AND vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL UNION ALL SELECT new_vin FROM tidied)
), close AS (
  SELECT f.vin, l.vin AS new_vin FROM failing f JOIN lost l ON length(f.vin) = length(l.vin) AND hamming(f.vin, l.vin) = 1
  WHERE f.vin NOT IN (SELECT vin FROM tidied)
), changed AS (
  FROM tidied UNION ALL FROM close
  WHERE vin IN (SELECT vin FROM close GROUP BY vin HAVING count(*) = 1)
    AND new_vin IN (SELECT new_vin FROM close GROUP BY new_vin HAVING count(*) = 1)
), small AS (
  SELECT 'people' AS table_name, person_id AS row_key, 'kind' AS column_name, kind AS old_value,
         lower(regexp_replace(kind, '[ \t\r\n]', '', 'g')) AS new_value FROM people
  UNION ALL SELECT 'thefts', theft_id::VARCHAR, 'status', status, lower(regexp_replace(status, '[ \t\r\n]', '', 'g')) FROM thefts
  UNION ALL SELECT 'registrations', registration_id::VARCHAR, 'plate', plate, upper(regexp_replace(plate, '[ \t\r\n]', '', 'g'))
  FROM registrations
)
SELECT * FROM small WHERE old_value <> new_value AND CASE column_name
  WHEN 'kind' THEN new_value IN ('citizen', 'officer') WHEN 'status' THEN new_value IN ('found', 'missing')
  ELSE regexp_full_match(new_value, '[A-FH-NPR-VX-Z0-9]*[0-9][A-FH-NPR-VX-Z0-9]*') END
UNION ALL SELECT 'vehicles', vin, 'vin', vin, new_vin FROM changed
UNION ALL SELECT 'registrations', registration_id::VARCHAR, 'vin', r.vin, new_vin FROM registrations r JOIN changed c ON r.vin = c.vin
UNION ALL SELECT 'thefts', theft_id::VARCHAR, 'vin', t.vin, new_vin FROM thefts t JOIN changed c ON t.vin = c.vin
