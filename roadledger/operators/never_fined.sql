-- People who were never the driver on a stored fine.
SELECT p.person_id, p.first_name, p.last_name
FROM people p
WHERE NOT EXISTS (SELECT 1 FROM fines f WHERE f.driver_id = p.person_id)
