-- Person ids that are not birth numbers.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'person_id' AS column_name FROM people WHERE person_id IS NOT NULL AND NOT regexp_full_match(person_id, '[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}')
) AS failures
