-- Per scope: flag errors, missing pools and whether the pool refresh is blocked.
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
), per_scope AS (
  SELECT run_year, fishery_code, species_code,
         CAST(count(CASE WHEN (pooled_data_indicator AND pooled_expansion_id IS NULL)
                          OR (NOT pooled_data_indicator AND pooled_expansion_id IS NOT NULL) THEN 1 END) AS BIGINT) AS flag_errors
  FROM strata GROUP BY run_year, fishery_code, species_code
), mp AS (
  SELECT run_year, fishery_code, species_code, CAST(count(*) AS BIGINT) AS missing_pools
  FROM missing_pool GROUP BY run_year, fishery_code, species_code
)
SELECT p.run_year, p.fishery_code, p.species_code, p.flag_errors, CAST(coalesce(mp.missing_pools, 0) AS BIGINT) AS missing_pools,
       p.flag_errors > 0 OR coalesce(mp.missing_pools, 0) > 0 AS blocked
FROM per_scope p LEFT JOIN mp USING (run_year, fishery_code, species_code)
