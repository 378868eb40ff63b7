-- Positive recounted cells with no stored result row.
WITH strata AS (
  SELECT e.id, e.expansion_category_id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT id, expansion_id, result_type_id FROM recovery_fish
), cells AS (
  SELECT s.id AS expansion_id, s.expansion_category_id, t.id AS result_type_id, t.code,
         (SELECT count(*) FROM fish WHERE fish.expansion_id = s.id AND fish.result_type_id = t.id) AS new_count
  FROM strata s, result_type_lut t
)
SELECT c.expansion_id, c.result_type_id, CAST(c.new_count AS BIGINT) AS recovery_count
FROM cells c
WHERE c.code IN ('1','2','3','4','7','8','9') AND c.new_count > 0
  AND NOT EXISTS (SELECT 1 FROM recovery_result r WHERE r.expansion_id = c.expansion_id AND r.result_type_id = c.result_type_id)
