-- The stored snapshot: every theft whose status is exactly 'missing', all columns.
SELECT * FROM thefts WHERE status = 'missing'
