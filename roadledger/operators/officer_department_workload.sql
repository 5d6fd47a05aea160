WITH work AS (
  SELECT officer_id, registered_on AS day, 'r' AS what FROM registrations
  UNION ALL SELECT officer_id, stolen_on, 't' FROM thefts
  UNION ALL SELECT officer_id, issued_on, 'f' FROM fines
),
officers AS (SELECT person_id, max(department) AS department FROM people GROUP BY person_id)
SELECT coalesce(department, '') AS department, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) FILTER (what = 'r') AS registrations, count(*) FILTER (what = 't') AS thefts,
       count(*) FILTER (what = 'f') AS fines
FROM work LEFT JOIN officers ON person_id = officer_id
GROUP BY 1, 2
