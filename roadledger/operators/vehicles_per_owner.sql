-- Vehicles owned per person, people with none left out.
SELECT p.person_id, p.first_name, p.last_name, count(*) AS vehicle_count
FROM people p JOIN vehicles v ON p.person_id = v.owner_id
GROUP BY p.person_id, p.first_name, p.last_name
