-- Negative damages, points, validities and durations.
SELECT DISTINCT * FROM (
SELECT 'thefts' AS table_name, CAST(theft_id AS VARCHAR) AS row_key, 'damage' AS column_name FROM thefts WHERE damage < 0
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points' AS column_name FROM fines WHERE points < 0
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS row_key, 'points_valid_for' AS column_name FROM fines WHERE points_valid_for < 0
UNION ALL
SELECT 'bans' AS table_name, CAST(ban_id AS VARCHAR) AS row_key, 'duration' AS column_name FROM bans WHERE duration < 0
) AS failures
