-- Rows read, accepted and rejected per table when the registry is loaded parents first:
-- a row is accepted when it breaks no rule, shares no key (or badge) and every reference names an accepted parent.
WITH ok_people AS (
  SELECT * FROM people
  WHERE coalesce(NOT (
      coalesce(person_id IS NULL OR person_id = '', false)
      OR coalesce(first_name IS NULL OR first_name = '', false)
      OR coalesce(last_name IS NULL OR last_name = '', false)
      OR coalesce(birth_date IS NULL, false)
      OR coalesce(address IS NULL OR address = '', false)
      OR coalesce(email IS NULL OR email = '', false)
      OR coalesce(password IS NULL OR password = '', false)
      OR coalesce(kind IS NULL OR kind = '', false)
      OR coalesce(strlen(person_id) > 11, false)
      OR coalesce(strlen(first_name) > 20, false)
      OR coalesce(strlen(last_name) > 20, false)
      OR coalesce(strlen(address) > 50, false)
      OR coalesce(strlen(email) > 50, false)
      OR coalesce(strlen(password) > 20, false)
      OR coalesce(strlen(licence_classes) > 30, false)
      OR coalesce(strlen(rank) > 10, false)
      OR coalesce(strlen(department) > 30, false)
      OR coalesce(strlen(kind) > 10, false)
      OR coalesce(score >= 10000000000 OR score <= -10000000000, false)
      OR coalesce(badge_no >= 10000000000 OR badge_no <= -10000000000, false)
      OR coalesce(NOT regexp_full_match(person_id, '[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}'), false)
      OR coalesce(NOT regexp_full_match(email, '[A-Za-z0-9.\\]+@[A-Za-z]+\.[A-Za-z]+'), false)
      OR coalesce(kind NOT IN ('citizen', 'officer'), false)
      OR coalesce(NOT (kind IS NULL OR (kind = 'citizen' AND badge_no IS NULL AND rank IS NULL AND department IS NULL) OR (kind = 'officer' AND badge_no IS NOT NULL AND rank IS NOT NULL AND department IS NOT NULL)), false)
    ), false)
    AND coalesce(person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2), false)
    AND coalesce((badge_no IS NULL OR badge_no NOT IN (SELECT badge_no FROM people WHERE badge_no IS NOT NULL GROUP BY badge_no HAVING count(*) >= 2)), false)
),
ok_vehicles AS (
  SELECT * FROM vehicles
  WHERE coalesce(NOT (
      coalesce(vin IS NULL OR vin = '', false)
      OR coalesce(owner_id IS NULL OR owner_id = '', false)
      OR coalesce(model IS NULL OR model = '', false)
      OR coalesce(body_type IS NULL OR body_type = '', false)
      OR coalesce(colour IS NULL OR colour = '', false)
      OR coalesce(built_year IS NULL, false)
      OR coalesce(condition IS NULL OR condition = '', false)
      OR coalesce(emission_class IS NULL OR emission_class = '', false)
      OR coalesce(strlen(vin) > 17, false)
      OR coalesce(strlen(owner_id) > 11, false)
      OR coalesce(strlen(model) > 30, false)
      OR coalesce(strlen(body_type) > 20, false)
      OR coalesce(strlen(colour) > 20, false)
      OR coalesce(strlen(condition) > 20, false)
      OR coalesce(strlen(emission_class) > 6, false)
      OR coalesce(built_year >= 10000 OR built_year <= -10000, false)
      OR coalesce(NOT regexp_full_match(vin, '[0-9][A-Z0-9]{10}[0-9]{6}'), false)
    ), false)
    AND coalesce(vin NOT IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) >= 2), false)
    AND coalesce((owner_id IS NULL OR owner_id IN (SELECT person_id FROM ok_people)), false)
),
ok_registrations AS (
  SELECT * FROM registrations
  WHERE coalesce(NOT (
      coalesce(registration_id IS NULL, false)
      OR coalesce(vin IS NULL OR vin = '', false)
      OR coalesce(officer_id IS NULL OR officer_id = '', false)
      OR coalesce(owner_id IS NULL OR owner_id = '', false)
      OR coalesce(registered_on IS NULL, false)
      OR coalesce(plate IS NULL OR plate = '', false)
      OR coalesce(strlen(vin) > 17, false)
      OR coalesce(strlen(officer_id) > 11, false)
      OR coalesce(strlen(owner_id) > 11, false)
      OR coalesce(strlen(plate) > 8, false)
      OR coalesce(NOT regexp_full_match(plate, '[A-FH-NPR-VX-Z0-9]*[0-9][A-FH-NPR-VX-Z0-9]*'), false)
    ), false)
    AND coalesce(registration_id NOT IN (SELECT registration_id FROM registrations WHERE registration_id IS NOT NULL GROUP BY registration_id HAVING count(*) >= 2), false)
    AND coalesce((vin IS NULL OR vin IN (SELECT vin FROM ok_vehicles)), false)
    AND coalesce((officer_id IS NULL OR officer_id IN (SELECT person_id FROM ok_people)), false)
    AND coalesce((owner_id IS NULL OR owner_id IN (SELECT person_id FROM ok_people)), false)
),
ok_thefts AS (
  SELECT * FROM thefts
  WHERE coalesce(NOT (
      coalesce(theft_id IS NULL, false)
      OR coalesce(vin IS NULL OR vin = '', false)
      OR coalesce(officer_id IS NULL OR officer_id = '', false)
      OR coalesce(stolen_on IS NULL, false)
      OR coalesce(place IS NULL OR place = '', false)
      OR coalesce(damage IS NULL, false)
      OR coalesce(status IS NULL OR status = '', false)
      OR coalesce(strlen(vin) > 17, false)
      OR coalesce(strlen(officer_id) > 11, false)
      OR coalesce(strlen(place) > 50, false)
      OR coalesce(strlen(status) > 14, false)
      OR coalesce(damage >= 10000000000 OR damage <= -10000000000, false)
      OR coalesce(status NOT IN ('found', 'missing'), false)
      OR coalesce(damage < 0, false)
    ), false)
    AND coalesce(theft_id NOT IN (SELECT theft_id FROM thefts WHERE theft_id IS NOT NULL GROUP BY theft_id HAVING count(*) >= 2), false)
    AND coalesce((vin IS NULL OR vin IN (SELECT vin FROM ok_vehicles)), false)
    AND coalesce((officer_id IS NULL OR officer_id IN (SELECT person_id FROM ok_people)), false)
),
ok_fines AS (
  SELECT * FROM fines
  WHERE coalesce(NOT (
      coalesce(fine_id IS NULL, false)
      OR coalesce(driver_id IS NULL OR driver_id = '', false)
      OR coalesce(officer_id IS NULL OR officer_id = '', false)
      OR coalesce(reason IS NULL OR reason = '', false)
      OR coalesce(points IS NULL, false)
      OR coalesce(points_valid_for IS NULL, false)
      OR coalesce(issued_on IS NULL, false)
      OR coalesce(place IS NULL OR place = '', false)
      OR coalesce(strlen(driver_id) > 11, false)
      OR coalesce(strlen(officer_id) > 11, false)
      OR coalesce(strlen(reason) > 50, false)
      OR coalesce(strlen(place) > 50, false)
      OR coalesce(points >= 10000000000 OR points <= -10000000000, false)
      OR coalesce(points_valid_for >= 10000000000 OR points_valid_for <= -10000000000, false)
      OR coalesce(points < 0, false)
      OR coalesce(points_valid_for < 0, false)
    ), false)
    AND coalesce(fine_id NOT IN (SELECT fine_id FROM fines WHERE fine_id IS NOT NULL GROUP BY fine_id HAVING count(*) >= 2), false)
    AND coalesce((driver_id IS NULL OR driver_id IN (SELECT person_id FROM ok_people)), false)
    AND coalesce((officer_id IS NULL OR officer_id IN (SELECT person_id FROM ok_people)), false)
),
ok_bans AS (
  SELECT * FROM bans
  WHERE coalesce(NOT (
      coalesce(ban_id IS NULL, false)
      OR coalesce(driver_id IS NULL OR driver_id = '', false)
      OR coalesce(officer_id IS NULL OR officer_id = '', false)
      OR coalesce(reason IS NULL OR reason = '', false)
      OR coalesce(duration IS NULL, false)
      OR coalesce(issued_on IS NULL, false)
      OR coalesce(strlen(driver_id) > 11, false)
      OR coalesce(strlen(officer_id) > 11, false)
      OR coalesce(strlen(reason) > 50, false)
      OR coalesce(duration >= 10000000000 OR duration <= -10000000000, false)
      OR coalesce(duration < 0, false)
    ), false)
    AND coalesce(ban_id NOT IN (SELECT ban_id FROM bans WHERE ban_id IS NOT NULL GROUP BY ban_id HAVING count(*) >= 2), false)
    AND coalesce((driver_id IS NULL OR driver_id IN (SELECT person_id FROM ok_people)), false)
    AND coalesce((officer_id IS NULL OR officer_id IN (SELECT person_id FROM ok_people)), false)
)
SELECT 'people' AS table_name, (SELECT count(*) FROM people) AS rows_read, (SELECT count(*) FROM ok_people) AS rows_accepted,
       (SELECT count(*) FROM people) - (SELECT count(*) FROM ok_people) AS rows_rejected
UNION ALL
SELECT 'vehicles' AS table_name, (SELECT count(*) FROM vehicles) AS rows_read, (SELECT count(*) FROM ok_vehicles) AS rows_accepted,
       (SELECT count(*) FROM vehicles) - (SELECT count(*) FROM ok_vehicles) AS rows_rejected
UNION ALL
SELECT 'registrations' AS table_name, (SELECT count(*) FROM registrations) AS rows_read, (SELECT count(*) FROM ok_registrations) AS rows_accepted,
       (SELECT count(*) FROM registrations) - (SELECT count(*) FROM ok_registrations) AS rows_rejected
UNION ALL
SELECT 'thefts' AS table_name, (SELECT count(*) FROM thefts) AS rows_read, (SELECT count(*) FROM ok_thefts) AS rows_accepted,
       (SELECT count(*) FROM thefts) - (SELECT count(*) FROM ok_thefts) AS rows_rejected
UNION ALL
SELECT 'fines' AS table_name, (SELECT count(*) FROM fines) AS rows_read, (SELECT count(*) FROM ok_fines) AS rows_accepted,
       (SELECT count(*) FROM fines) - (SELECT count(*) FROM ok_fines) AS rows_rejected
UNION ALL
SELECT 'bans' AS table_name, (SELECT count(*) FROM bans) AS rows_read, (SELECT count(*) FROM ok_bans) AS rows_accepted,
       (SELECT count(*) FROM bans) - (SELECT count(*) FROM ok_bans) AS rows_rejected
