-- Estimated catch per scope and tag code, with its standard error from sampling and from uncertain catch.
WITH strata AS (
  SELECT e.id, e.run_year, f.code AS fishery_code, s.cwt_species_code AS species_code, e.expansion_factor_qty AS f,
         CASE WHEN e.pooled_data_indicator AND e.pooled_expansion_id IS NOT NULL THEN 'pool ' || e.pooled_expansion_id ELSE 'stratum ' || e.id END AS unit,
         CASE WHEN e.pooled_data_indicator AND e.pooled_expansion_id IS NOT NULL THEN p.pooled_catch_coefficient_of_variation_qty
              ELSE e.catch_coefficient_of_variation_qty END AS cv
  FROM expansion e JOIN fishery_lut f ON f.id = e.fishery_id JOIN species_lut s ON s.id = e.species_id
  LEFT JOIN pooled_expansion p ON p.id = e.pooled_expansion_id
  WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632' AND e.expansion_factor_qty IS NOT NULL
), decoded AS (
  SELECT r.expansion_id, r.tag_code, count(DISTINCT r.id) AS n
  FROM recovery_fish r JOIN result_type_lut t ON t.id = r.result_type_id
  WHERE t.code = '1' AND r.tag_code IS NOT NULL GROUP BY r.expansion_id, r.tag_code
), units AS (
  SELECT run_year, fishery_code, species_code, tag_code, unit, sum(n * f) AS e, max(coalesce(cv, 0)) AS cv,
         sum(CAST(n * f * greatest(f - 1, 0) AS DOUBLE)) AS sampling
  FROM strata JOIN decoded ON decoded.expansion_id = strata.id
  GROUP BY run_year, fishery_code, species_code, tag_code, unit
)
SELECT run_year, fishery_code, species_code, tag_code, CAST(sum(e) AS DECIMAL(27,2)) AS estimated_count,
       sqrt(sum(sampling + (CAST(e AS DOUBLE) * CAST(cv AS DOUBLE) / 100) ** 2)) AS standard_error
FROM units GROUP BY run_year, fishery_code, species_code, tag_code
