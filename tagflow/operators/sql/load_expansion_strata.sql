-- Strata with fishery and species lookup matches, plus their codes.
SELECT e.*, f.code AS fishery_code, s.cwt_species_code AS species_code
FROM expansion e JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
