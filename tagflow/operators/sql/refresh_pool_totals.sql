-- Every pool row, with periods and totals refreshed for pools of unblocked scopes that do not span scopes.
WITH strata AS (
  SELECT e.*, f.code AS fishery_code, s.cwt_species_code AS species_code FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), pool_flag AS (
  SELECT 'pool_flag' AS "check", run_year, fishery_code, species_code, id AS expansion_id, pooled_expansion_id
  FROM strata
  WHERE (pooled_data_indicator AND pooled_expansion_id IS NULL) OR (NOT pooled_data_indicator AND pooled_expansion_id IS NOT NULL)
), missing_pool AS (
  SELECT DISTINCT 'missing_pool' AS "check", run_year, fishery_code, species_code, CAST(NULL AS VARCHAR) AS expansion_id, pooled_expansion_id
  FROM strata WHERE pooled_data_indicator AND pooled_expansion_id IS NOT NULL
    AND pooled_expansion_id NOT IN (SELECT id FROM pooled_expansion)
), spans AS (
  SELECT pooled_expansion_id FROM expansion WHERE pooled_expansion_id IS NOT NULL
  GROUP BY pooled_expansion_id HAVING count(DISTINCT (run_year, fishery_id, species_id)) > 1
), pool_spans AS (
  SELECT DISTINCT 'pool_spans_scopes' AS "check", run_year, fishery_code, species_code, CAST(NULL AS VARCHAR) AS expansion_id, pooled_expansion_id
  FROM strata WHERE pooled_expansion_id IN (SELECT pooled_expansion_id FROM spans)
), pooled_members AS (
  SELECT s.*, p.pooled_catch_count, p.pooled_tag_checked_count FROM strata s JOIN pooled_expansion p ON p.id = s.pooled_expansion_id
  WHERE s.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632' AND s.pooled_data_indicator
), pool_catch_sample AS (
  SELECT 'pool_catch_sample' AS "check", run_year, fishery_code, species_code, id AS expansion_id, pooled_expansion_id
  FROM pooled_members
  WHERE pooled_catch_count IS NULL OR pooled_catch_count <= 0 OR pooled_tag_checked_count IS NULL OR pooled_tag_checked_count <= 0
), pooled_awareness AS (
  SELECT 'pooled_awareness' AS "check", run_year, fishery_code, species_code, id AS expansion_id, pooled_expansion_id
  FROM pooled_members WHERE awareness_qty IS NOT NULL
), unpooled_has_pool_id AS (
  SELECT 'unpooled_has_pool_id' AS "check", run_year, fishery_code, species_code, id AS expansion_id, pooled_expansion_id
  FROM strata WHERE expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632' AND pooled_data_indicator = false
    AND catch_count > 0 AND tag_checked_count > 0 AND pooled_expansion_id IS NOT NULL
), blocked AS (
  SELECT DISTINCT run_year, fishery_code, species_code FROM pool_flag
  UNION SELECT DISTINCT run_year, fishery_code, species_code FROM missing_pool
), totals AS (
  SELECT pooled_expansion_id, min(time_period_number) AS b, max(time_period_number) AS e,
         CAST(sum(catch_count) AS BIGINT) AS c, CAST(sum(tag_checked_count) AS BIGINT) AS s,
         min(run_year) AS run_year, min(fishery_code) AS fishery_code, min(species_code) AS species_code
  FROM strata WHERE pooled_data_indicator AND pooled_expansion_id IS NOT NULL GROUP BY pooled_expansion_id
), ok AS (
  SELECT t.* FROM totals t
  WHERE t.pooled_expansion_id NOT IN (SELECT pooled_expansion_id FROM spans)
    AND NOT EXISTS (SELECT 1 FROM blocked k WHERE k.run_year = t.run_year AND k.fishery_code = t.fishery_code AND k.species_code = t.species_code)
)
SELECT p.id,
  CASE WHEN ok.pooled_expansion_id IS NOT NULL THEN ok.b ELSE p.period_begin_number END AS period_begin_number,
  CASE WHEN ok.pooled_expansion_id IS NOT NULL THEN ok.e ELSE p.period_end_number END AS period_end_number,
  CASE WHEN ok.pooled_expansion_id IS NOT NULL THEN ok.c ELSE p.pooled_catch_count END AS pooled_catch_count,
  CASE WHEN ok.pooled_expansion_id IS NOT NULL THEN ok.s ELSE p.pooled_tag_checked_count END AS pooled_tag_checked_count,
  p.pooled_catch_coefficient_of_variation_qty
FROM pooled_expansion p LEFT JOIN ok ON ok.pooled_expansion_id = p.id
