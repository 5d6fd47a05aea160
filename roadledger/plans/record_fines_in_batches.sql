-- Final score and new automatic bans per person after all new fines (one pass).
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
),
a AS (SELECT driver_id, sum(points) AS s FROM v GROUP BY driver_id),
nb AS (SELECT driver_id, count(*) AS n FROM r WHERE new_score > 10 GROUP BY driver_id)
SELECT p.person_id, CAST(p.score + coalesce(a.s, 0) AS BIGINT) AS final_score, coalesce(nb.n, 0) AS new_bans
FROM people p LEFT JOIN a ON p.person_id = a.driver_id LEFT JOIN nb ON p.person_id = nb.driver_id
WHERE (p.score + coalesce(a.s, 0)) IS DISTINCT FROM p.score OR coalesce(nb.n, 0) > 0
