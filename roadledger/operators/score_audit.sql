-- People whose stored score differs from the points of their fines.
WITH s AS (SELECT driver_id, sum(points) AS pts, count(*) AS n FROM fines GROUP BY driver_id)
SELECT p.person_id, p.score AS stored_score, CAST(coalesce(s.pts, 0) AS BIGINT) AS expected_score,
       CAST(coalesce(s.n, 0) AS BIGINT) AS fines
FROM people p LEFT JOIN s ON p.person_id = s.driver_id
WHERE p.score IS NOT NULL AND p.score <> coalesce(s.pts, 0)
