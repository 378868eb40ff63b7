-- Stored result counts by type summed over every stratum carrying a processed pool id.
WITH pools AS (
  SELECT DISTINCT e.pooled_expansion_id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id IN ('183cb1b9-01c4-598e-a0c7-5bee2f17f632', '83426204-edf2-b98e-7f31-26b3944217cc')
    AND e.pooled_expansion_id IS NOT NULL
), rows AS (
  SELECT m.pooled_expansion_id, t.code, r.recovery_count
  FROM expansion m JOIN pools p ON m.pooled_expansion_id = p.pooled_expansion_id
  JOIN recovery_result r ON r.expansion_id = m.id
  LEFT JOIN result_type_lut t ON r.result_type_id = t.id
)
SELECT pooled_expansion_id,
  CAST(coalesce(sum(CASE WHEN code='1' THEN recovery_count END), 0) AS BIGINT) AS t1,
  CAST(coalesce(sum(CASE WHEN code='2' THEN recovery_count END), 0) AS BIGINT) AS t2,
  CAST(coalesce(sum(CASE WHEN code='3' THEN recovery_count END), 0) AS BIGINT) AS t3,
  CAST(coalesce(sum(CASE WHEN code='4' THEN recovery_count END), 0) AS BIGINT) AS t4,
  CAST(coalesce(sum(CASE WHEN code='7' THEN recovery_count END), 0) AS BIGINT) AS t7,
  CAST(coalesce(sum(CASE WHEN code='8' THEN recovery_count END), 0) AS BIGINT) AS t8,
  CAST(coalesce(sum(CASE WHEN code='9' THEN recovery_count END), 0) AS BIGINT) AS t9
FROM rows GROUP BY pooled_expansion_id
