-- Unresolved thefts with the stolen vehicle's model.
SELECT t.theft_id, v.model, t.place, t.stolen_on
FROM vehicles v JOIN thefts t ON v.vin = t.vin
WHERE t.status = 'missing'
