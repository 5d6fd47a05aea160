-- Every failure of every registry rule, each once.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name, 'required' AS rule FROM people WHERE person_id IS NULL OR person_id = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'first_name' AS column_name, 'required' AS rule FROM people WHERE first_name IS NULL OR first_name = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'last_name' AS column_name, 'required' AS rule FROM people WHERE last_name IS NULL OR last_name = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'birth_date' AS column_name, 'required' AS rule FROM people WHERE birth_date IS NULL
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'address' AS column_name, 'required' AS rule FROM people WHERE address IS NULL OR address = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'email' AS column_name, 'required' AS rule FROM people WHERE email IS NULL OR email = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'password' AS column_name, 'required' AS rule FROM people WHERE password IS NULL OR password = ''
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name, 'required' AS rule FROM people WHERE kind IS NULL OR kind = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name, 'required' AS rule FROM vehicles WHERE vin IS NULL OR vin = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'owner_id' AS column_name, 'required' AS rule FROM vehicles WHERE owner_id IS NULL OR owner_id = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'model' AS column_name, 'required' AS rule FROM vehicles WHERE model IS NULL OR model = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'body_type' AS column_name, 'required' AS rule FROM vehicles WHERE body_type IS NULL OR body_type = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'colour' AS column_name, 'required' AS rule FROM vehicles WHERE colour IS NULL OR colour = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'built_year' AS column_name, 'required' AS rule FROM vehicles WHERE built_year IS NULL
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'condition' AS column_name, 'required' AS rule FROM vehicles WHERE condition IS NULL OR condition = ''
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'emission_class' AS column_name, 'required' AS rule FROM vehicles WHERE emission_class IS NULL OR emission_class = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'registration_id' AS column_name, 'required' AS rule FROM registrations WHERE registration_id IS NULL
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'vin' AS column_name, 'required' AS rule FROM registrations WHERE vin IS NULL OR vin = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'required' AS rule FROM registrations WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'owner_id' AS column_name, 'required' AS rule FROM registrations WHERE owner_id IS NULL OR owner_id = ''
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'registered_on' AS column_name, 'required' AS rule FROM registrations WHERE registered_on IS NULL
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'plate' AS column_name, 'required' AS rule FROM registrations WHERE plate IS NULL OR plate = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'theft_id' AS column_name, 'required' AS rule FROM thefts WHERE theft_id IS NULL
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'vin' AS column_name, 'required' AS rule FROM thefts WHERE vin IS NULL OR vin = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'required' AS rule FROM thefts WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'stolen_on' AS column_name, 'required' AS rule FROM thefts WHERE stolen_on IS NULL
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'place' AS column_name, 'required' AS rule FROM thefts WHERE place IS NULL OR place = ''
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'damage' AS column_name, 'required' AS rule FROM thefts WHERE damage IS NULL
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'status' AS column_name, 'required' AS rule FROM thefts WHERE status IS NULL OR status = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'fine_id' AS column_name, 'required' AS rule FROM fines WHERE fine_id IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'driver_id' AS column_name, 'required' AS rule FROM fines WHERE driver_id IS NULL OR driver_id = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'required' AS rule FROM fines WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'reason' AS column_name, 'required' AS rule FROM fines WHERE reason IS NULL OR reason = ''
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points' AS column_name, 'required' AS rule FROM fines WHERE points IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points_valid_for' AS column_name, 'required' AS rule FROM fines WHERE points_valid_for IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'issued_on' AS column_name, 'required' AS rule FROM fines WHERE issued_on IS NULL
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'place' AS column_name, 'required' AS rule FROM fines WHERE place IS NULL OR place = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'ban_id' AS column_name, 'required' AS rule FROM bans WHERE ban_id IS NULL
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'driver_id' AS column_name, 'required' AS rule FROM bans WHERE driver_id IS NULL OR driver_id = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'required' AS rule FROM bans WHERE officer_id IS NULL OR officer_id = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'reason' AS column_name, 'required' AS rule FROM bans WHERE reason IS NULL OR reason = ''
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'duration' AS column_name, 'required' AS rule FROM bans WHERE duration IS NULL
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'issued_on' AS column_name, 'required' AS rule FROM bans WHERE issued_on IS NULL
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name, 'width' AS rule FROM people WHERE strlen(person_id) > 11
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'first_name' AS column_name, 'width' AS rule FROM people WHERE strlen(first_name) > 20
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'last_name' AS column_name, 'width' AS rule FROM people WHERE strlen(last_name) > 20
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'address' AS column_name, 'width' AS rule FROM people WHERE strlen(address) > 50
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'email' AS column_name, 'width' AS rule FROM people WHERE strlen(email) > 50
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'password' AS column_name, 'width' AS rule FROM people WHERE strlen(password) > 20
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'licence_classes' AS column_name, 'width' AS rule FROM people WHERE strlen(licence_classes) > 30
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'rank' AS column_name, 'width' AS rule FROM people WHERE strlen(rank) > 10
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'department' AS column_name, 'width' AS rule FROM people WHERE strlen(department) > 30
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name, 'width' AS rule FROM people WHERE strlen(kind) > 10
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'score' AS column_name, 'width' AS rule FROM people WHERE (score >= 10000000000 OR score <= -10000000000)
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'badge_no' AS column_name, 'width' AS rule FROM people WHERE (badge_no >= 10000000000 OR badge_no <= -10000000000)
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(vin) > 17
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'owner_id' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(owner_id) > 11
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'model' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(model) > 30
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'body_type' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(body_type) > 20
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'colour' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(colour) > 20
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'condition' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(condition) > 20
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'emission_class' AS column_name, 'width' AS rule FROM vehicles WHERE strlen(emission_class) > 6
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'built_year' AS column_name, 'width' AS rule FROM vehicles WHERE (built_year >= 10000 OR built_year <= -10000)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'vin' AS column_name, 'width' AS rule FROM registrations WHERE strlen(vin) > 17
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'width' AS rule FROM registrations WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'owner_id' AS column_name, 'width' AS rule FROM registrations WHERE strlen(owner_id) > 11
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'plate' AS column_name, 'width' AS rule FROM registrations WHERE strlen(plate) > 8
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'vin' AS column_name, 'width' AS rule FROM thefts WHERE strlen(vin) > 17
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'width' AS rule FROM thefts WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'place' AS column_name, 'width' AS rule FROM thefts WHERE strlen(place) > 50
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'status' AS column_name, 'width' AS rule FROM thefts WHERE strlen(status) > 14
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'damage' AS column_name, 'width' AS rule FROM thefts WHERE (damage >= 10000000000 OR damage <= -10000000000)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'driver_id' AS column_name, 'width' AS rule FROM fines WHERE strlen(driver_id) > 11
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'width' AS rule FROM fines WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'reason' AS column_name, 'width' AS rule FROM fines WHERE strlen(reason) > 50
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'place' AS column_name, 'width' AS rule FROM fines WHERE strlen(place) > 50
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points' AS column_name, 'width' AS rule FROM fines WHERE (points >= 10000000000 OR points <= -10000000000)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points_valid_for' AS column_name, 'width' AS rule FROM fines WHERE (points_valid_for >= 10000000000 OR points_valid_for <= -10000000000)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'driver_id' AS column_name, 'width' AS rule FROM bans WHERE strlen(driver_id) > 11
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'width' AS rule FROM bans WHERE strlen(officer_id) > 11
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'reason' AS column_name, 'width' AS rule FROM bans WHERE strlen(reason) > 50
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'duration' AS column_name, 'width' AS rule FROM bans WHERE (duration >= 10000000000 OR duration <= -10000000000)
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name, 'primary_key' AS rule FROM people WHERE person_id IN (SELECT person_id FROM people WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2)
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name, 'primary_key' AS rule FROM vehicles WHERE vin IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) >= 2)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'registration_id' AS column_name, 'primary_key' AS rule FROM registrations WHERE registration_id IN (SELECT registration_id FROM registrations WHERE registration_id IS NOT NULL GROUP BY registration_id HAVING count(*) >= 2)
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'theft_id' AS column_name, 'primary_key' AS rule FROM thefts WHERE theft_id IN (SELECT theft_id FROM thefts WHERE theft_id IS NOT NULL GROUP BY theft_id HAVING count(*) >= 2)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'fine_id' AS column_name, 'primary_key' AS rule FROM fines WHERE fine_id IN (SELECT fine_id FROM fines WHERE fine_id IS NOT NULL GROUP BY fine_id HAVING count(*) >= 2)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'ban_id' AS column_name, 'primary_key' AS rule FROM bans WHERE ban_id IN (SELECT ban_id FROM bans WHERE ban_id IS NOT NULL GROUP BY ban_id HAVING count(*) >= 2)
UNION ALL
SELECT 'people' AS table_name, person_id AS row_key, 'badge_no' AS column_name, 'unique' AS rule FROM people WHERE badge_no IN (SELECT badge_no FROM people WHERE badge_no IS NOT NULL GROUP BY badge_no HAVING count(*) >= 2)
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'owner_id' AS column_name, 'foreign_key' AS rule FROM vehicles WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'vin' AS column_name, 'foreign_key' AS rule FROM registrations WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'foreign_key' AS rule FROM registrations WHERE officer_id IS NOT NULL AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'owner_id' AS column_name, 'foreign_key' AS rule FROM registrations WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'vin' AS column_name, 'foreign_key' AS rule FROM thefts WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'foreign_key' AS rule FROM thefts WHERE officer_id IS NOT NULL AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'driver_id' AS column_name, 'foreign_key' AS rule FROM fines WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'foreign_key' AS rule FROM fines WHERE officer_id IS NOT NULL AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'driver_id' AS column_name, 'foreign_key' AS rule FROM bans WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'officer_id' AS column_name, 'foreign_key' AS rule FROM bans WHERE officer_id IS NOT NULL AND officer_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name, 'birth_number' AS rule FROM people WHERE person_id IS NOT NULL AND NOT regexp_full_match(person_id, '[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}')
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'email' AS column_name, 'email' AS rule FROM people WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9.\\]+@[A-Za-z]+\.[A-Za-z]+')
UNION ALL
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name, 'vin' AS rule FROM vehicles WHERE vin IS NOT NULL AND NOT regexp_full_match(vin, '[0-9][A-Z0-9]{10}[0-9]{6}')
UNION ALL
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'plate' AS column_name, 'plate' AS rule FROM registrations WHERE plate IS NOT NULL AND NOT regexp_full_match(plate, '[A-FH-NPR-VX-Z0-9]*[0-9][A-FH-NPR-VX-Z0-9]*')
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name, 'enum' AS rule FROM people WHERE kind IS NOT NULL AND kind NOT IN ('citizen', 'officer')
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'status' AS column_name, 'enum' AS rule FROM thefts WHERE status IS NOT NULL AND status NOT IN ('found', 'missing')
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'damage' AS column_name, 'non_negative' AS rule FROM thefts WHERE damage < 0
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points' AS column_name, 'non_negative' AS rule FROM fines WHERE points < 0
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points_valid_for' AS column_name, 'non_negative' AS rule FROM fines WHERE points_valid_for < 0
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'duration' AS column_name, 'non_negative' AS rule FROM bans WHERE duration < 0
UNION ALL
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name, 'officer_fields' AS rule FROM people WHERE NOT (kind IS NULL OR (kind = 'citizen' AND badge_no IS NULL AND rank IS NULL AND department IS NULL) OR (kind = 'officer' AND badge_no IS NOT NULL AND rank IS NOT NULL AND department IS NOT NULL))
) AS failures
