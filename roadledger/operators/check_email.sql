-- Emails outside the allowed form.
SELECT DISTINCT * FROM (
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'email' AS column_name FROM people WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9.\\]+@[A-Za-z]+\.[A-Za-z]+')
) AS failures
