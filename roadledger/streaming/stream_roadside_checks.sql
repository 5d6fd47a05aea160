-- What is known about the vehicles that carried each plate on the day it was asked about.
WITH periods AS (
  SELECT plate, vin, owner_id, registered_on AS since,
    lead(registered_on) OVER (PARTITION BY vin ORDER BY registered_on, registration_id) AS until
  FROM registrations
), carried AS (
  SELECT lookup_id, CAST(asked_at AS DATE) AS day, vin, owner_id
  FROM plate_lookups q JOIN periods p ON q.plate = p.plate AND since <= CAST(asked_at AS DATE)
    AND (until IS NULL OR CAST(asked_at AS DATE) < until)
)
SELECT lookup_id,
  (SELECT count(DISTINCT vin) FROM carried c WHERE c.lookup_id = q.lookup_id) AS vehicles,
  coalesce((SELECT list_sort(list(DISTINCT c.vin)) FROM carried c JOIN thefts t ON t.vin = c.vin AND t.status = 'missing'
    AND t.stolen_on <= c.day WHERE c.lookup_id = q.lookup_id), []) AS missing,
  coalesce((SELECT list_sort(list(DISTINCT c.owner_id)) FROM carried c JOIN bans b ON b.driver_id = c.owner_id AND b.duration > 0
    AND b.issued_on <= c.day AND (b.duration >= 9999 OR c.day < b.issued_on + CAST(b.duration AS INTEGER))
    WHERE c.lookup_id = q.lookup_id), []) AS banned_owners
FROM plate_lookups q
