-- Distinct fish of each in-scope stratum by adipose clip status of their mark code.
WITH strata AS (
  SELECT e.id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id,
         CASE WHEN starts_with(m.code, '5') THEN 1 WHEN starts_with(m.code, '0') THEN 2
              WHEN starts_with(m.code, '9') THEN 3 WHEN m.code = 'UNDT' THEN 4 END AS st
  FROM recovery_fish r JOIN mark_lut m ON r.external_mark_id = m.id
), c AS (
  SELECT s.id AS expansion_id,
         CAST(count(CASE WHEN st = 1 THEN 1 END) AS BIGINT) AS clipped_count,
         CAST(count(CASE WHEN st = 2 THEN 1 END) AS BIGINT) AS not_clipped_count,
         CAST(count(CASE WHEN st = 3 THEN 1 END) AS BIGINT) AS unknown_count,
         CAST(count(CASE WHEN st = 4 THEN 1 END) AS BIGINT) AS undeterminable_count
  FROM strata s LEFT JOIN fish ON fish.expansion_id = s.id
  GROUP BY s.id
)
SELECT *, clipped_count + not_clipped_count + unknown_count + undeterminable_count AS total_count FROM c
