-- Plates carried by two or more registrations of known vehicles.
SELECT r.plate, count(*) AS registrations, count(DISTINCT r.vin) AS vehicles
FROM registrations r
WHERE r.plate IS NOT NULL AND r.vin IN (SELECT vin FROM vehicles WHERE vin IS NOT NULL)
GROUP BY r.plate
HAVING count(*) >= 2
