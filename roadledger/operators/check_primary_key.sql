-- Missing keys and keys shared by two or more rows.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name FROM people WHERE person_id IS NULL OR person_id = '' OR person_id IN (SELECT person_id FROM people GROUP BY person_id HAVING count(*) >= 2)
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name FROM vehicles WHERE vin IS NULL OR vin = '' OR vin IN (SELECT vin FROM vehicles GROUP BY vin HAVING count(*) >= 2)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'registration_id' AS column_name FROM registrations WHERE registration_id IS NULL OR registration_id IN (SELECT registration_id FROM registrations GROUP BY registration_id HAVING count(*) >= 2)
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'theft_id' AS column_name FROM thefts WHERE theft_id IS NULL OR theft_id IN (SELECT theft_id FROM thefts GROUP BY theft_id HAVING count(*) >= 2)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'fine_id' AS column_name FROM fines WHERE fine_id IS NULL OR fine_id IN (SELECT fine_id FROM fines GROUP BY fine_id HAVING count(*) >= 2)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'ban_id' AS column_name FROM bans WHERE ban_id IS NULL OR ban_id IN (SELECT ban_id FROM bans GROUP BY ban_id HAVING count(*) >= 2)
) AS failures
