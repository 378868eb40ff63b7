-- Decoded fish and fish expanded by the stored factor, per scope and tag code, over category 1 strata.
WITH strata AS (
  SELECT e.*, f.code AS fishery_code, s.cwt_species_code AS species_code FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, r.tag_code
  FROM recovery_fish r JOIN result_type_lut t ON r.result_type_id = t.id
  WHERE t.code = '1' AND r.tag_code IS NOT NULL
), per AS (
  SELECT s.run_year, s.fishery_code, s.species_code, fish.tag_code, s.expansion_factor_qty, count(*) AS n
  FROM strata s JOIN fish ON fish.expansion_id = s.id
  GROUP BY s.id, s.run_year, s.fishery_code, s.species_code, fish.tag_code, s.expansion_factor_qty
)
SELECT run_year, fishery_code, species_code, tag_code, CAST(sum(n) AS BIGINT) AS decoded_count,
       CAST(sum(n * expansion_factor_qty) AS DECIMAL(27,2)) AS estimated_count,
       CAST(coalesce(sum(CASE WHEN expansion_factor_qty IS NULL THEN n END), 0) AS BIGINT) AS unexpanded_count
FROM per GROUP BY run_year, fishery_code, species_code, tag_code
