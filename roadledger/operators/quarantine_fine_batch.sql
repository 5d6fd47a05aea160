-- Distinct new fines that cannot be recorded, with the sorted names of the rules they break.
WITH b AS (SELECT DISTINCT * FROM fine_batch),
k AS (SELECT person_id FROM people WHERE person_id IS NOT NULL),
q AS (
  SELECT arrival_seq, driver_id, officer_id, list_sort(list_distinct(list_filter([
    CASE WHEN driver_id IS NULL OR driver_id = '' OR officer_id IS NULL OR officer_id = ''
           OR reason IS NULL OR reason = '' OR place IS NULL OR place = ''
           OR points IS NULL OR points_valid_for IS NULL OR issued_on IS NULL THEN 'required' END,
    CASE WHEN strlen(reason) > 50 OR strlen(place) > 50
           OR points >= 10000000000 OR points <= -10000000000
           OR points_valid_for >= 10000000000 OR points_valid_for <= -10000000000 THEN 'width' END,
    CASE WHEN points < 0 OR points_valid_for < 0 THEN 'non_negative' END,
    CASE WHEN (driver_id <> '' AND driver_id NOT IN (SELECT person_id FROM k))
           OR (officer_id <> '' AND officer_id NOT IN (SELECT person_id FROM k)) THEN 'foreign_key' END
  ], lambda x: x IS NOT NULL))) AS rules
  FROM b
)
SELECT arrival_seq, driver_id, officer_id, rules FROM q WHERE len(rules) > 0
