-- In-scope strata whose stored snout count differs from the total of their stored result counts.
WITH t AS (
  SELECT e.id AS expansion_id, e.snout_count AS old_snout_count,
         CAST(coalesce((SELECT sum(r.recovery_count) FROM recovery_result r WHERE r.expansion_id = e.id), 0) AS BIGINT) AS new_snout_count
  FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
)
SELECT * FROM t WHERE old_snout_count IS DISTINCT FROM new_snout_count
