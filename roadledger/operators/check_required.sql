-- Missing values (NULL or empty text) in mandatory columns.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name FROM people WHERE person_id IS NULL OR person_id = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'first_name' AS column_name FROM people WHERE first_name IS NULL OR first_name = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'last_name' AS column_name FROM people WHERE last_name IS NULL OR last_name = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'birth_date' AS column_name FROM people WHERE birth_date IS NULL
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'address' AS column_name FROM people WHERE address IS NULL OR address = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'email' AS column_name FROM people WHERE email IS NULL OR email = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'password' AS column_name FROM people WHERE password IS NULL OR password = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name FROM people WHERE kind IS NULL OR kind = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name FROM vehicles WHERE vin IS NULL OR vin = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'owner_id' AS column_name FROM vehicles WHERE owner_id IS NULL OR owner_id = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'model' AS column_name FROM vehicles WHERE model IS NULL OR model = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'body_type' AS column_name FROM vehicles WHERE body_type IS NULL OR body_type = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'colour' AS column_name FROM vehicles WHERE colour IS NULL OR colour = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'built_year' AS column_name FROM vehicles WHERE built_year IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'condition' AS column_name FROM vehicles WHERE condition IS NULL OR condition = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'emission_class' AS column_name FROM vehicles WHERE emission_class IS NULL OR emission_class = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'registration_id' AS column_name FROM registrations WHERE registration_id IS NULL
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'vin' AS column_name FROM registrations WHERE vin IS NULL OR vin = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM registrations WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'owner_id' AS column_name FROM registrations WHERE owner_id IS NULL OR owner_id = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'registered_on' AS column_name FROM registrations WHERE registered_on IS NULL
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'plate' AS column_name FROM registrations WHERE plate IS NULL OR plate = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'theft_id' AS column_name FROM thefts WHERE theft_id IS NULL
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'vin' AS column_name FROM thefts WHERE vin IS NULL OR vin = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM thefts WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'stolen_on' AS column_name FROM thefts WHERE stolen_on IS NULL
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'place' AS column_name FROM thefts WHERE place IS NULL OR place = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'damage' AS column_name FROM thefts WHERE damage IS NULL
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'status' AS column_name FROM thefts WHERE status IS NULL OR status = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'fine_id' AS column_name FROM fines WHERE fine_id IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'driver_id' AS column_name FROM fines WHERE driver_id IS NULL OR driver_id = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM fines WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'reason' AS column_name FROM fines WHERE reason IS NULL OR reason = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points' AS column_name FROM fines WHERE points IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points_valid_for' AS column_name FROM fines WHERE points_valid_for IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'issued_on' AS column_name FROM fines WHERE issued_on IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'place' AS column_name FROM fines WHERE place IS NULL OR place = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'ban_id' AS column_name FROM bans WHERE ban_id IS NULL
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'driver_id' AS column_name FROM bans WHERE driver_id IS NULL OR driver_id = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM bans WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'reason' AS column_name FROM bans WHERE reason IS NULL OR reason = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'duration' AS column_name FROM bans WHERE duration IS NULL
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'issued_on' AS column_name FROM bans WHERE issued_on IS NULL
) AS failures
