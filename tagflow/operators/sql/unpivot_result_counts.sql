-- Seven rows per in-scope stratum: distinct fish of each counted result type, zeros kept.
WITH strata AS (
  SELECT e.id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT id, expansion_id, result_type_id FROM recovery_fish
), types AS (
  SELECT id, code FROM result_type_lut WHERE code IN ('1','2','3','4','7','8','9')
)
SELECT s.id AS expansion_id, t.id AS result_type_id,
       CAST((SELECT count(*) FROM fish WHERE fish.expansion_id = s.id AND fish.result_type_id = t.id) AS BIGINT) AS recovery_count
FROM strata s, types t
