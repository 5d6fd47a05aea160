-- Vehicles whose owner differs from the owner on their latest registration.
WITH latest AS (
  SELECT vin, owner_id, registration_id, registered_on,
         row_number() OVER (PARTITION BY vin ORDER BY registered_on DESC, registration_id DESC) AS rn
  FROM registrations
)
SELECT v.vin, v.owner_id, l.owner_id AS registered_owner_id, l.registration_id, l.registered_on
FROM vehicles v JOIN latest l ON v.vin = l.vin AND l.rn = 1
WHERE v.owner_id IS DISTINCT FROM l.owner_id
