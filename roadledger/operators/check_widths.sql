-- Text over its byte limit and numbers over their declared digits.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name FROM people WHERE strlen(person_id) > 11
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'first_name' AS column_name FROM people WHERE strlen(first_name) > 20
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'last_name' AS column_name FROM people WHERE strlen(last_name) > 20
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'address' AS column_name FROM people WHERE strlen(address) > 50
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'email' AS column_name FROM people WHERE strlen(email) > 50
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'password' AS column_name FROM people WHERE strlen(password) > 20
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'licence_classes' AS column_name FROM people WHERE strlen(licence_classes) > 30
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'rank' AS column_name FROM people WHERE strlen(rank) > 10
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'department' AS column_name FROM people WHERE strlen(department) > 30
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name FROM people WHERE strlen(kind) > 10
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'score' AS column_name FROM people WHERE (score >= 10000000000 OR score <= -10000000000)
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'badge_no' AS column_name FROM people WHERE (badge_no >= 10000000000 OR badge_no <= -10000000000)
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name FROM vehicles WHERE strlen(vin) > 17
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'owner_id' AS column_name FROM vehicles WHERE strlen(owner_id) > 11
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'model' AS column_name FROM vehicles WHERE strlen(model) > 30
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'body_type' AS column_name FROM vehicles WHERE strlen(body_type) > 20
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'colour' AS column_name FROM vehicles WHERE strlen(colour) > 20
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'condition' AS column_name FROM vehicles WHERE strlen(condition) > 20
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'emission_class' AS column_name FROM vehicles WHERE strlen(emission_class) > 6
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'built_year' AS column_name FROM vehicles WHERE (built_year >= 10000 OR built_year <= -10000)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'vin' AS column_name FROM registrations WHERE strlen(vin) > 17
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM registrations WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'owner_id' AS column_name FROM registrations WHERE strlen(owner_id) > 11
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'plate' AS column_name FROM registrations WHERE strlen(plate) > 8
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'vin' AS column_name FROM thefts WHERE strlen(vin) > 17
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM thefts WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'place' AS column_name FROM thefts WHERE strlen(place) > 50
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'status' AS column_name FROM thefts WHERE strlen(status) > 14
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'damage' AS column_name FROM thefts WHERE (damage >= 10000000000 OR damage <= -10000000000)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'driver_id' AS column_name FROM fines WHERE strlen(driver_id) > 11
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM fines WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'reason' AS column_name FROM fines WHERE strlen(reason) > 50
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'place' AS column_name FROM fines WHERE strlen(place) > 50
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points' AS column_name FROM fines WHERE (points >= 10000000000 OR points <= -10000000000)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points_valid_for' AS column_name FROM fines WHERE (points_valid_for >= 10000000000 OR points_valid_for <= -10000000000)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'driver_id' AS column_name FROM bans WHERE strlen(driver_id) > 11
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'officer_id' AS column_name FROM bans WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'reason' AS column_name FROM bans WHERE strlen(reason) > 50
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'duration' AS column_name FROM bans WHERE (duration >= 10000000000 OR duration <= -10000000000)
) AS failures
