-- Plates of the wrong form.
SELECT DISTINCT * FROM (
SELECT 'registrations' AS table_name, CAST(registration_id AS VARCHAR) AS row_key, 'plate' AS column_name FROM registrations WHERE plate IS NOT NULL AND NOT regexp_full_match(plate, '[A-FH-NPR-VX-Z0-9]*[0-9][A-FH-NPR-VX-Z0-9]*')
) AS failures
