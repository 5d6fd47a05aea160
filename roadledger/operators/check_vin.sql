-- VINs of the wrong form.
SELECT DISTINCT * FROM (
SELECT 'vehicles' AS table_name, CAST(vin AS VARCHAR) AS row_key, 'vin' AS column_name FROM vehicles WHERE vin IS NOT NULL AND NOT regexp_full_match(vin, '[0-9][A-Z0-9]{10}[0-9]{6}')
) AS failures
