-- Registrations, thefts and fines each person recorded as officer.
WITH work AS (
  SELECT officer_id, 1 AS r, 0 AS t, 0 AS f FROM registrations
  UNION ALL SELECT officer_id, 0, 1, 0 FROM thefts
  UNION ALL SELECT officer_id, 0, 0, 1 FROM fines
), g AS (
  SELECT officer_id, CAST(sum(r) AS BIGINT) AS registrations, CAST(sum(t) AS BIGINT) AS thefts,
         CAST(sum(f) AS BIGINT) AS fines
  FROM work GROUP BY officer_id
)
SELECT p.person_id, p.kind, p.department, g.registrations, g.thefts, g.fines
FROM people p JOIN g ON p.person_id = g.officer_id
