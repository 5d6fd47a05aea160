-- Exact median and 90th percentile (rank ceil(q * n)) of damage per officer.
WITH r AS (
  SELECT officer_id, damage,
         row_number() OVER (PARTITION BY officer_id ORDER BY damage) AS rk,
         count(*) OVER (PARTITION BY officer_id) AS n
  FROM thefts
)
SELECT p.person_id, r.n AS theft_count,
       max(r.damage) FILTER (WHERE r.rk = CAST(ceil(0.5 * r.n) AS BIGINT)) AS median_damage,
       max(r.damage) FILTER (WHERE r.rk = CAST(ceil(0.9 * r.n) AS BIGINT)) AS p90_damage
FROM people p JOIN r ON p.person_id = r.officer_id
GROUP BY p.person_id, r.n
