-- Strata carrying a processed pool id that have no stored result row.
WITH pools AS (
  SELECT DISTINCT e.pooled_expansion_id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id IN ('183cb1b9-01c4-598e-a0c7-5bee2f17f632', '83426204-edf2-b98e-7f31-26b3944217cc')
    AND e.pooled_expansion_id IS NOT NULL
)
SELECT DISTINCT m.pooled_expansion_id, m.id AS expansion_id
FROM expansion m JOIN pools p ON m.pooled_expansion_id = p.pooled_expansion_id
WHERE NOT EXISTS (SELECT 1 FROM recovery_result r WHERE r.expansion_id = m.id)
