-- Non-empty references with no parent row.
SELECT DISTINCT * FROM (
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'owner_id' AS column_name FROM vehicles WHERE owner_id IS NOT NULL AND owner_id <> '' AND owner_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'vin' AS column_name FROM registrations WHERE vin IS NOT NULL AND vin <> '' AND vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM registrations WHERE officer_id IS NOT NULL AND officer_id <> '' AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'owner_id' AS column_name FROM registrations WHERE owner_id IS NOT NULL AND owner_id <> '' AND owner_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'vin' AS column_name FROM thefts WHERE vin IS NOT NULL AND vin <> '' AND vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM thefts WHERE officer_id IS NOT NULL AND officer_id <> '' AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'driver_id' AS column_name FROM fines WHERE driver_id IS NOT NULL AND driver_id <> '' AND driver_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM fines WHERE officer_id IS NOT NULL AND officer_id <> '' AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'driver_id' AS column_name FROM bans WHERE driver_id IS NOT NULL AND driver_id <> '' AND driver_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM bans WHERE officer_id IS NOT NULL AND officer_id <> '' AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
) AS failures
