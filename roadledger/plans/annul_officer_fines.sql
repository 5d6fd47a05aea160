-- Scores and automatic bans of the drivers whom the busiest officer fined in 2026, with and without these fines.
WITH busiest AS (SELECT officer_id FROM fines GROUP BY officer_id ORDER BY count(*) DESC, officer_id LIMIT 1),
judged AS (
  SELECT fine_id, driver_id, points, coalesce(officer_id = (SELECT officer_id FROM busiest)
    AND issued_on BETWEEN DATE '2026-01-01' AND DATE '2026-10-31', false) AS wrong FROM fines
), running AS (
  SELECT driver_id, wrong, points, sum(points) OVER (PARTITION BY driver_id ORDER BY fine_id ROWS UNBOUNDED PRECEDING) AS old_total,
    sum(CASE WHEN NOT wrong THEN points END) OVER (PARTITION BY driver_id ORDER BY fine_id ROWS UNBOUNDED PRECEDING) AS new_total
  FROM judged
), drivers AS (
  SELECT driver_id, count(*) FILTER (wrong) AS annulled, coalesce(sum(points), 0) AS old_score,
    coalesce(sum(points) FILTER (NOT wrong), 0) AS new_score, count(*) FILTER (old_total > 10) AS old_bans,
    count(*) FILTER (NOT wrong AND new_total > 10) AS new_bans
  FROM running GROUP BY driver_id
)
SELECT person_id, annulled, CAST(old_score AS BIGINT) AS old_score, CAST(new_score AS BIGINT) AS new_score, old_bans, new_bans
FROM people JOIN drivers ON person_id = driver_id WHERE annulled > 0
