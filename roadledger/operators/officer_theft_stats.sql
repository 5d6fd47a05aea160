-- Thefts recorded and their mean damage per recording officer.
SELECT p.person_id, p.first_name, p.last_name, count(*) AS theft_count, CAST(avg(t.damage) AS DOUBLE) AS avg_damage
FROM people p JOIN thefts t ON p.person_id = t.officer_id
GROUP BY p.person_id, p.first_name, p.last_name
