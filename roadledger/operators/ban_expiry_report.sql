WITH running AS (
  SELECT ban_id, driver_id, issued_on, duration,
         CASE WHEN duration < 9999 THEN issued_on + CAST(duration AS INTEGER) END AS ends_on
  FROM bans
  WHERE duration > 0 AND issued_on <= DATE '2026-10-31'
    AND (duration >= 9999 OR issued_on + CAST(duration AS INTEGER) > DATE '2026-10-31')
)
SELECT *, count(*) OVER d AS driver_bans,
       CASE WHEN count(ends_on) OVER d = count(*) OVER d THEN max(ends_on) OVER d END AS driver_free_on
FROM running WINDOW d AS (PARTITION BY driver_id)
