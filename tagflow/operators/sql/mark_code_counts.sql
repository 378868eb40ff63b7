-- Distinct fish per mark code for each in-scope stratum; a stratum without matched fish gets (NULL, 0).
WITH strata AS (
  SELECT e.id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, m.code
  FROM recovery_fish r JOIN mark_lut m ON r.external_mark_id = m.id
)
SELECT s.id AS expansion_id, fish.code AS mark_code, CAST(count(fish.id) AS BIGINT) AS fish_count
FROM strata s LEFT JOIN fish ON fish.expansion_id = s.id
GROUP BY s.id, fish.code
