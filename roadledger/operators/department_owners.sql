-- Officers of the traffic department who own at least one vehicle.
SELECT p.person_id, p.first_name, p.last_name
FROM people p
WHERE p.kind = 'officer' AND p.department = 'traffic'
  AND p.person_id IN (SELECT owner_id FROM vehicles WHERE owner_id IS NOT NULL)
