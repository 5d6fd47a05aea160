-- Scores rebuilt from zero over all stored fines in fine_id order; fines whose running total is above 10.
WITH f AS (SELECT * FROM fines WHERE driver_id IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)),
r AS (
  SELECT *, sum(points) OVER (PARTITION BY driver_id ORDER BY fine_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS running_score
  FROM f
)
SELECT fine_id, driver_id, CAST(running_score AS BIGINT) AS running_score, officer_id,
       points_valid_for AS duration, issued_on
FROM r WHERE running_score > 10
