WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY registered_on, registration_id) AS n FROM registrations
),
turns AS (
  SELECT plate, vin, min(n) AS first_n, max(n) AS last_n, min(registered_on) AS from_date
  FROM (SELECT *, row_number() OVER (PARTITION BY plate ORDER BY n)
                - row_number() OVER (PARTITION BY plate, vin ORDER BY n) AS island FROM ordered)
  GROUP BY plate, vin, island
),
given_up AS (
  SELECT t.plate, t.first_n, min(o.registered_on) AS day
  FROM turns t JOIN ordered o ON o.vin = t.vin AND o.plate <> t.plate AND o.n > t.last_n
  GROUP BY t.plate, t.first_n
)
SELECT t.plate, row_number() OVER p AS turn, t.vin, t.from_date,
       least(lead(t.from_date) OVER p, g.day) AS to_date
FROM turns t LEFT JOIN given_up g USING (plate, first_n)
WHERE t.plate IN (SELECT plate FROM registrations GROUP BY plate HAVING count(DISTINCT vin) > 1)
WINDOW p AS (PARTITION BY t.plate ORDER BY t.first_n)
