-- Next state of recovery_result after recounting every in-scope stratum.
WITH strata AS (
  SELECT e.id, e.expansion_category_id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT id, expansion_id, result_type_id FROM recovery_fish
), cells AS (
  SELECT s.id AS expansion_id, s.expansion_category_id, t.id AS result_type_id, t.code,
         (SELECT count(*) FROM fish WHERE fish.expansion_id = s.id AND fish.result_type_id = t.id) AS new_count
  FROM strata s, result_type_lut t
), counted AS (
  SELECT * FROM cells WHERE code IN ('1','2','3','4','7','8','9')
), untouched AS (
  SELECT r.* FROM recovery_result r
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.expansion_id = r.expansion_id AND c.result_type_id = r.result_type_id)
), touched AS (
  SELECT c.expansion_id, c.result_type_id, c.new_count AS recovery_count
  FROM counted c LEFT JOIN recovery_result r ON r.expansion_id = c.expansion_id AND r.result_type_id = c.result_type_id
  WHERE c.new_count > 0 OR (r.expansion_id IS NOT NULL AND coalesce(r.recovery_count, 0) = 0)
)
SELECT expansion_id, result_type_id, CAST(recovery_count AS BIGINT) AS recovery_count FROM untouched
UNION ALL
SELECT expansion_id, result_type_id, CAST(recovery_count AS BIGINT) FROM touched
