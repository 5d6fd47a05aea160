-- Current score and number of valid fines per driver after all new fines.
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
)
SELECT v.driver_id, CAST(p.score + sum(v.points) AS BIGINT) AS score, count(*) AS fines
FROM v JOIN (SELECT DISTINCT person_id, score FROM people) p ON v.driver_id = p.person_id
GROUP BY v.driver_id, p.score
