-- Grid cells of in-scope strata whose count changes in the recount (other types keep their count).
WITH strata AS (
  SELECT e.id, e.expansion_category_id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT id, expansion_id, result_type_id FROM recovery_fish
), cells AS (
  SELECT s.id AS expansion_id, s.expansion_category_id, t.id AS result_type_id, t.code,
         (SELECT count(*) FROM fish WHERE fish.expansion_id = s.id AND fish.result_type_id = t.id) AS new_count
  FROM strata s, result_type_lut t
), g AS (
  SELECT c.expansion_id, c.expansion_category_id, c.result_type_id,
         coalesce(r.recovery_count, 0) AS old_count,
         CASE WHEN c.code IN ('1','2','3','4','7','8','9') THEN c.new_count ELSE coalesce(r.recovery_count, 0) END AS new_count
  FROM cells c LEFT JOIN recovery_result r
    ON r.expansion_id = c.expansion_id AND r.result_type_id = c.result_type_id
)
SELECT expansion_id, expansion_category_id, result_type_id, CAST(old_count AS BIGINT) AS old_count,
       CAST(new_count AS BIGINT) AS new_count
FROM g WHERE old_count <> new_count
