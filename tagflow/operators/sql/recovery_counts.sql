-- Distinct fish of each in-scope stratum by result type code.
WITH strata AS (
  SELECT e.id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, t.code
  FROM recovery_fish r LEFT JOIN result_type_lut t ON r.result_type_id = t.id
)
SELECT s.id AS expansion_id,
       CAST(count(CASE WHEN code = '1' THEN 1 END) AS BIGINT) AS t1,
       CAST(count(CASE WHEN code = '2' THEN 1 END) AS BIGINT) AS t2,
       CAST(count(CASE WHEN code = '3' THEN 1 END) AS BIGINT) AS t3,
       CAST(count(CASE WHEN code = '4' THEN 1 END) AS BIGINT) AS t4,
       CAST(count(CASE WHEN code = '7' THEN 1 END) AS BIGINT) AS t7,
       CAST(count(CASE WHEN code = '8' THEN 1 END) AS BIGINT) AS t8,
       CAST(count(CASE WHEN code = '9' THEN 1 END) AS BIGINT) AS t9
FROM strata s LEFT JOIN fish ON fish.expansion_id = s.id
GROUP BY s.id
