-- In-scope strata with no fish carrying a classified clip mark.
SELECT e.id AS expansion_id
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
WHERE NOT EXISTS (
  SELECT 1 FROM recovery_fish r JOIN mark_lut m ON r.external_mark_id = m.id
  WHERE r.expansion_id = e.id
    AND (starts_with(m.code, '5') OR starts_with(m.code, '0') OR starts_with(m.code, '9') OR m.code = 'UNDT'))
