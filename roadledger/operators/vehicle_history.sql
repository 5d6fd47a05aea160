WITH events AS (
  SELECT vin, 'registration' AS event, registration_id AS record_id, registered_on AS happened_on, NULL AS status
  FROM registrations
  UNION ALL SELECT vin, 'theft', theft_id, stolen_on, status FROM thefts
),
owners AS (
  SELECT *, sum(is_new) OVER (PARTITION BY vin ORDER BY registered_on, registration_id) AS owner_no
  FROM (SELECT *, CASE WHEN owner_id IS NOT DISTINCT FROM lag(owner_id) OVER o AND row_number() OVER o > 1
                       THEN 0 ELSE 1 END AS is_new
        FROM registrations WINDOW o AS (PARTITION BY vin ORDER BY registered_on, registration_id))
)
SELECT e.vin, row_number() OVER (PARTITION BY e.vin ORDER BY e.happened_on, e.event, e.record_id) AS event_no,
       e.event, e.record_id, e.happened_on, o.plate, o.owner_id, CAST(coalesce(o.owner_no, 0) AS BIGINT) AS owner_no, e.status
FROM events e LEFT JOIN owners o ON o.registration_id = (
  SELECT arg_max(r.registration_id, (r.registered_on, r.registration_id)) FROM registrations r
  WHERE r.vin = e.vin AND (r.registered_on < e.happened_on OR r.registered_on = e.happened_on
    AND (e.event = 'theft' OR r.registration_id <= e.record_id)))
