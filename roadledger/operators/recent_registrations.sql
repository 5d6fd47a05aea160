-- Every registration of a vehicle built after 2000.
SELECT r.registration_id, v.model, v.vin, v.built_year, r.registered_on, r.plate
FROM vehicles v JOIN registrations r ON v.vin = r.vin
WHERE v.built_year > 2000
