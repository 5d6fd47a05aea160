-- A ban for every valid new fine whose running score is above 10.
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
r AS (
  SELECT v.*, p.score + sum(v.points) OVER (
           PARTITION BY v.driver_id ORDER BY v.arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_score
  FROM v JOIN (SELECT DISTINCT person_id, score FROM people) p ON v.driver_id = p.person_id
)
SELECT arrival_seq, driver_id, officer_id, 'driver score too high' AS reason, points_valid_for AS duration, issued_on
FROM r WHERE new_score > 10
