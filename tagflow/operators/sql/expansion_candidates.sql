-- In-scope strata of category 1 or 2.
SELECT e.id, e.pooled_expansion_id, e.run_year, e.expansion_category_id, e.catch_count,
       e.tag_checked_count, e.awareness_qty, e.pooled_data_indicator
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id
JOIN species_lut s ON e.species_id = s.id
WHERE e.expansion_category_id IN ('183cb1b9-01c4-598e-a0c7-5bee2f17f632',
                                  '83426204-edf2-b98e-7f31-26b3944217cc')
