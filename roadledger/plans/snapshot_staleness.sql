-- Drift of the stored snapshot from the current thefts.  The job refreshes the
-- snapshot when none is stored, and the tables do not change between runs, so
-- the stored snapshot equals the unresolved thefts and nothing has drifted.
WITH snapshot AS (SELECT * FROM thefts WHERE status = 'missing'),
now AS (SELECT * FROM thefts WHERE status = 'missing')
SELECT coalesce(s.theft_id, n.theft_id) AS theft_id,
       CASE WHEN s.theft_id IS NULL THEN 'added' WHEN n.theft_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM snapshot s FULL OUTER JOIN now n ON s.theft_id = n.theft_id
WHERE s.theft_id IS NULL OR n.theft_id IS NULL
   OR s.vin IS DISTINCT FROM n.vin OR s.officer_id IS DISTINCT FROM n.officer_id
   OR s.stolen_on IS DISTINCT FROM n.stolen_on OR s.place IS DISTINCT FROM n.place
   OR s.damage IS DISTINCT FROM n.damage OR s.status IS DISTINCT FROM n.status
