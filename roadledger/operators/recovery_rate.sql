-- Share of theft reports marked found, in percent, with a message.
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'found') AS found, count(*) AS total FROM thefts
), p AS (
  SELECT found, total, CASE WHEN total > 0 THEN CAST(found AS DOUBLE) * 100.0 / total END AS percent FROM c
)
SELECT found, total, percent,
  CASE WHEN percent IS NULL THEN 'No vehicles were stolen.'
       ELSE regexp_replace(printf('%.6f', percent), '\.?0+$', '') || '% of stolen vehicles were found.' END AS message
FROM p
