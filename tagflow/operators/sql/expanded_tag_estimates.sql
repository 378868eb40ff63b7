-- Decoded fish per tag code of each in-scope category 1 stratum, scaled by the stored factor.
WITH strata AS (
  SELECT e.* FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, r.tag_code
  FROM recovery_fish r JOIN result_type_lut t ON r.result_type_id = t.id
  WHERE t.code = '1' AND r.tag_code IS NOT NULL
)
SELECT s.id AS expansion_id, fish.tag_code, CAST(count(*) AS BIGINT) AS decoded_count,
       CAST(count(*) * s.expansion_factor_qty AS DECIMAL(27,2)) AS estimated_count
FROM strata s JOIN fish ON fish.expansion_id = s.id
GROUP BY s.id, fish.tag_code, s.expansion_factor_qty
