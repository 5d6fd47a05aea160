-- Per known driver and year: fines, points, automatic and manual bans.
WITH f AS (
  SELECT driver_id AS person_id, year(issued_on) AS year, count(*) AS fines, sum(points) AS points
  FROM fines GROUP BY 1, 2
), b AS (
  SELECT driver_id AS person_id, year(issued_on) AS year,
         count(*) FILTER (WHERE reason = 'driver score too high') AS automatic_bans,
         count(*) FILTER (WHERE reason IS DISTINCT FROM 'driver score too high') AS manual_bans
  FROM bans GROUP BY 1, 2
), h AS (
  SELECT coalesce(f.person_id, b.person_id) AS person_id, CAST(coalesce(f.year, b.year) AS INTEGER) AS year,
         coalesce(f.fines, 0) AS fines, CAST(coalesce(f.points, 0) AS BIGINT) AS points,
         coalesce(b.automatic_bans, 0) AS automatic_bans, coalesce(b.manual_bans, 0) AS manual_bans
  FROM f FULL OUTER JOIN b ON f.person_id = b.person_id AND f.year = b.year
)
SELECT * FROM h WHERE person_id IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
