-- In-scope strata flagged as pooled or carrying a pool id.
SELECT e.id AS expansion_id, e.pooled_expansion_id, e.pooled_data_indicator
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id
JOIN species_lut s ON e.species_id = s.id
WHERE e.pooled_data_indicator OR e.pooled_expansion_id IS NOT NULL
