-- Distinct fish that fail a reference check, with the first failing reason.
WITH fish AS (SELECT DISTINCT id, expansion_id, result_type_id FROM recovery_fish), r AS (
  SELECT id, expansion_id, result_type_id,
    CASE WHEN expansion_id IS NULL THEN 'missing_stratum'
         WHEN expansion_id NOT IN (SELECT id FROM expansion) THEN 'unknown_stratum'
         WHEN result_type_id IS NULL THEN 'missing_result_type'
         WHEN result_type_id NOT IN (SELECT id FROM result_type_lut) THEN 'unknown_result_type' END AS reason
  FROM fish
)
SELECT * FROM r WHERE reason IS NOT NULL
