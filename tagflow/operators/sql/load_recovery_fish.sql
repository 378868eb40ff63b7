-- Distinct fish naming a known stratum and result type, with the stratum's run year.
SELECT DISTINCT r.*, e.run_year
FROM recovery_fish r JOIN expansion e ON e.id = r.expansion_id
WHERE r.result_type_id IN (SELECT id FROM result_type_lut)
