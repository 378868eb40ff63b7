-- In-scope category 1 strata.
SELECT e.id AS expansion_id, e.pooled_expansion_id, e.pooled_data_indicator, e.catch_count,
       e.tag_checked_count, e.awareness_qty
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id
JOIN species_lut s ON e.species_id = s.id
WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
