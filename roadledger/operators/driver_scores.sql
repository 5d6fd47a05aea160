-- Every person's score plus the points of their valid new fines.
WITH b AS (SELECT DISTINCT * FROM fine_batch),
v AS (
  SELECT * FROM b
  WHERE driver_id IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
    AND officer_id IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
    AND reason IS NOT NULL AND reason <> '' AND strlen(reason) <= 50
    AND place IS NOT NULL AND place <> '' AND strlen(place) <= 50
    AND points IS NOT NULL AND points >= 0 AND points < 10000000000
    AND points_valid_for IS NOT NULL AND points_valid_for >= 0 AND points_valid_for < 10000000000
    AND issued_on IS NOT NULL
),
a AS (SELECT driver_id, sum(points) AS s FROM v GROUP BY driver_id)
SELECT p.person_id, CAST(p.score + coalesce(a.s, 0) AS BIGINT) AS score
FROM people p LEFT JOIN a ON p.person_id = a.driver_id
