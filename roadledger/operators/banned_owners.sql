-- Vehicle owners with any ban, one row per ban duration.
SELECT DISTINCT p.person_id, p.first_name, p.last_name, b.duration
FROM people p JOIN bans b ON p.person_id = b.driver_id
WHERE p.person_id IN (SELECT owner_id FROM vehicles WHERE owner_id IS NOT NULL)
