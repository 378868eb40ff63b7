-- Insert, update and delete actions bringing stored result counts in line with the recount.
WITH strata AS (
  SELECT e.id, e.expansion_category_id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT id, expansion_id, result_type_id FROM recovery_fish
), cells AS (
  SELECT s.id AS expansion_id, s.expansion_category_id, t.id AS result_type_id, t.code,
         (SELECT count(*) FROM fish WHERE fish.expansion_id = s.id AND fish.result_type_id = t.id) AS new_count
  FROM strata s, result_type_lut t
), pairs AS (
  SELECT c.expansion_id, c.result_type_id, r.recovery_count AS old_count, c.new_count,
         r.expansion_id IS NOT NULL AS stored
  FROM cells c LEFT JOIN recovery_result r
    ON r.expansion_id = c.expansion_id AND r.result_type_id = c.result_type_id
  WHERE c.code IN ('1','2','3','4','7','8','9')
), acts AS (
  SELECT *, CASE WHEN NOT stored AND new_count > 0 THEN 'insert'
                 WHEN stored AND old_count > 0 AND new_count = 0 THEN 'delete'
                 WHEN stored AND old_count IS DISTINCT FROM new_count THEN 'update' END AS action
  FROM pairs
)
SELECT action, expansion_id, result_type_id, CAST(old_count AS BIGINT) AS old_count, CAST(new_count AS BIGINT) AS new_count
FROM acts WHERE action IS NOT NULL
