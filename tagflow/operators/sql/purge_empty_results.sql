-- Result rows of unpooled category 1 and 2 strata whose seven counted types sum to 0.
WITH owners AS (
  SELECT e.id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id IN ('183cb1b9-01c4-598e-a0c7-5bee2f17f632', '83426204-edf2-b98e-7f31-26b3944217cc')
    AND e.pooled_expansion_id IS NULL
), sums AS (
  SELECT o.id, coalesce(sum(CASE WHEN t.code IN ('1','2','3','4','7','8','9') THEN r.recovery_count END), 0) AS counted
  FROM owners o JOIN recovery_result r ON r.expansion_id = o.id
  LEFT JOIN result_type_lut t ON r.result_type_id = t.id
  GROUP BY o.id
)
SELECT r.expansion_id, r.result_type_id
FROM recovery_result r JOIN sums ON sums.id = r.expansion_id
WHERE sums.counted = 0
