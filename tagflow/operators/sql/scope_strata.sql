-- In-scope strata (all scopes): strata whose fishery and species match the lookups.
SELECT e.id AS expansion_id, e.run_year, f.code AS fishery_code,
       s.cwt_species_code AS species_code, e.expansion_category_id
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id
JOIN species_lut s ON e.species_id = s.id
