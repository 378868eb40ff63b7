-- Unpooled category 1 and 2 strata; the eligibility predicate keeps all of them.
SELECT e.id AS expansion_id, e.expansion_category_id
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id
JOIN species_lut s ON e.species_id = s.id
WHERE e.expansion_category_id IN ('183cb1b9-01c4-598e-a0c7-5bee2f17f632',
                                  '83426204-edf2-b98e-7f31-26b3944217cc')
  AND e.pooled_expansion_id IS NULL
