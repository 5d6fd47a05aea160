WITH missing AS (SELECT * FROM thefts WHERE status = 'missing'),
asked AS (SELECT lookup_id, plate, CAST(asked_at AS DATE) AS day FROM plate_lookups),
carrying AS (
  SELECT m.theft_id, m.vin, m.stolen_on, a.day, arg_max(r.plate, (r.registered_on, r.registration_id)) AS plate
  FROM missing m JOIN registrations r ON r.vin = m.vin
  JOIN (SELECT DISTINCT day FROM asked) a ON r.registered_on <= a.day AND a.day > m.stolen_on
  GROUP BY ALL
)
SELECT m.theft_id, 'registration' AS source, r.registration_id AS record_id, m.vin, r.registered_on AS seen_on
FROM missing m JOIN registrations r ON r.vin = m.vin AND r.registered_on > m.stolen_on
UNION ALL
SELECT c.theft_id, 'lookup', a.lookup_id, c.vin, a.day FROM carrying c JOIN asked a ON a.plate = c.plate AND a.day = c.day
