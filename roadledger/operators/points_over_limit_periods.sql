WITH valid AS (SELECT * FROM fines WHERE points > 0 AND points_valid_for > 0),
changes AS (
  SELECT driver_id, issued_on AS day FROM valid
  UNION
  SELECT driver_id, issued_on + CAST(points_valid_for AS INTEGER) FROM valid WHERE points_valid_for < 9999
),
totals AS (
  SELECT c.driver_id, c.day, lead(c.day) OVER (PARTITION BY c.driver_id ORDER BY c.day) AS next_day,
         (SELECT coalesce(sum(v.points), 0) FROM valid v WHERE v.driver_id = c.driver_id AND v.issued_on <= c.day
            AND (v.points_valid_for >= 9999 OR date_diff('day', v.issued_on, c.day) < v.points_valid_for)) AS total
  FROM changes c
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY day)
          - row_number() OVER (PARTITION BY driver_id, total > 10 ORDER BY day) AS island
  FROM totals
)
SELECT driver_id, min(day) AS from_date,
       CASE WHEN count(next_day) = count(*) THEN max(next_day) - 1 END AS to_date, CAST(max(total) AS BIGINT) AS peak
FROM islands WHERE total > 10
GROUP BY driver_id, island
