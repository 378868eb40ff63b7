-- Sum of all stored result counts of each in-scope stratum, 0 when none.
SELECT e.id AS expansion_id,
       CAST(coalesce((SELECT sum(r.recovery_count) FROM recovery_result r WHERE r.expansion_id = e.id), 0) AS BIGINT) AS snout_count
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
