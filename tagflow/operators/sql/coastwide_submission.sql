-- A recovery record per distinct recovered fish of an in-scope stratum that has a lab outcome.
SELECT DISTINCT r.id AS recovery_id, r.expansion_id AS catch_sample_id, e.run_year, f.code AS fishery_code,
       s.cwt_species_code AS species_code, t.code AS tag_status, r.tag_code, r.recovery_datetime,
       CASE WHEN t.code = '1' AND e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
            THEN e.expansion_factor_qty END AS estimated_number
FROM recovery_fish r
JOIN expansion e ON e.id = r.expansion_id
JOIN fishery_lut f ON f.id = e.fishery_id JOIN species_lut s ON s.id = e.species_id
JOIN result_type_lut t ON t.id = r.result_type_id
WHERE t.code IN ('1', '2', '3', '4', '7', '8', '9')
