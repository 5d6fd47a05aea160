-- Found and total theft reports and the found share in percent.
WITH c AS (SELECT count(*) FILTER (WHERE status = 'found') AS found, count(*) AS total FROM thefts)
SELECT found, total, CASE WHEN total > 0 THEN CAST(found AS DOUBLE) * 100.0 / total END AS percent FROM c
