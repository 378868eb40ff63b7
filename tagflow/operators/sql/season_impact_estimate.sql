-- Fish of each tag code that the latest season's catch would take at the rates of all earlier years.
WITH strata AS (
  SELECT e.id, e.run_year, f.code AS fishery_code, s.cwt_species_code AS species_code, coalesce(e.time_period_type_id, '') AS period_type,
         e.time_period_number AS period, e.catch_count, e.expansion_factor_qty AS factor
  FROM expansion e JOIN fishery_lut f ON f.id = e.fishery_id JOIN species_lut s ON s.id = e.species_id
  WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632' AND e.catch_count > 0
), planned AS (
  SELECT fishery_code, species_code, period_type, period, sum(catch_count) AS planned_catch
  FROM strata WHERE run_year = (SELECT max(run_year) FROM strata) GROUP BY ALL
), base AS (
  SELECT * FROM strata WHERE run_year < (SELECT max(run_year) FROM strata) AND factor IS NOT NULL
), base_catch AS (
  SELECT fishery_code, species_code, period_type, period, sum(catch_count) AS base_catch FROM base GROUP BY ALL
), decoded AS (
  SELECT r.expansion_id, r.tag_code, count(DISTINCT r.id) AS n
  FROM recovery_fish r JOIN result_type_lut t ON t.id = r.result_type_id
  WHERE t.code = '1' AND r.tag_code IS NOT NULL GROUP BY r.expansion_id, r.tag_code
)
SELECT b.fishery_code, b.species_code, d.tag_code,
       sum(CAST(d.n * b.factor AS DOUBLE) * CAST(p.planned_catch AS DOUBLE) / CAST(c.base_catch AS DOUBLE)) AS expected_count
FROM base b JOIN decoded d ON d.expansion_id = b.id
JOIN planned p USING (fishery_code, species_code, period_type, period)
JOIN base_catch c USING (fishery_code, species_code, period_type, period)
GROUP BY b.fishery_code, b.species_code, d.tag_code
