-- Badge numbers shared by two or more people.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, person_id AS row_key, 'badge_no' AS column_name FROM people WHERE badge_no IN (SELECT badge_no FROM people WHERE badge_no IS NOT NULL GROUP BY badge_no HAVING count(*) >= 2)
) AS failures
