-- Person kinds and theft statuses outside their allowed values.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name FROM people WHERE kind IS NOT NULL AND kind NOT IN ('citizen', 'officer')
UNION ALL
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'status' AS column_name FROM thefts WHERE status IS NOT NULL AND status NOT IN ('found', 'missing')
) AS failures
