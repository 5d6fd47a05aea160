-- People whose officer fields do not match their kind.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'kind' AS column_name FROM people WHERE NOT (kind IS NULL OR (kind = 'citizen' AND badge_no IS NULL AND rank IS NULL AND department IS NULL) OR (kind = 'officer' AND badge_no IS NOT NULL AND rank IS NOT NULL AND department IS NOT NULL))
) AS failures
