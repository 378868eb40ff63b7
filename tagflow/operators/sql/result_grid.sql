-- Every in-scope stratum times every result type with the stored count or 0.
SELECT e.id AS expansion_id, e.expansion_category_id, t.id AS result_type_id,
       CAST(coalesce(r.recovery_count, 0) AS BIGINT) AS old_count
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
CROSS JOIN result_type_lut t
LEFT JOIN recovery_result r ON r.expansion_id = e.id AND r.result_type_id = t.id
