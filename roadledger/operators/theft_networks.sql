WITH RECURSIVE owned AS (
  SELECT DISTINCT vin, owner_id FROM (
    SELECT vin, owner_id FROM vehicles UNION ALL SELECT vin, owner_id FROM registrations)
  WHERE owner_id IS NOT NULL AND vin IN (SELECT vin FROM thefts)
),
reached(person_id, other) AS (
  SELECT DISTINCT owner_id, owner_id FROM owned
  UNION
  SELECT r.person_id, b.owner_id
  FROM reached r JOIN owned a ON a.owner_id = r.other JOIN owned b ON b.vin = a.vin
),
members AS (SELECT person_id, min(other) AS network_id, count(*) AS people FROM reached GROUP BY person_id),
losses AS (
  SELECT network_id, count(DISTINCT vin) AS vehicles, sum(n) AS thefts
  FROM (SELECT DISTINCT network_id, vin FROM members JOIN owned ON owner_id = person_id)
  JOIN (SELECT vin, count(*) AS n FROM thefts GROUP BY vin) USING (vin)
  GROUP BY network_id
)
SELECT person_id, network_id, people, vehicles, CAST(thefts AS BIGINT) AS thefts FROM members JOIN losses USING (network_id)
