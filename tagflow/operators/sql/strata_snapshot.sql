-- In-scope strata with stored values and their own adjustments of types 8, 3 and 4.
WITH adj AS (
  SELECT a.expansion_id,
         max(CASE WHEN t.code = '8' THEN a.adjustment_qty END) AS adj8,
         max(CASE WHEN t.code = '3' THEN a.adjustment_qty END) AS adj3,
         max(CASE WHEN t.code = '4' THEN a.adjustment_qty END) AS adj4
  FROM expansion_adjustment a JOIN result_type_lut t ON a.result_type_id = t.id
  GROUP BY a.expansion_id
)
SELECT e.id AS expansion_id, e.run_year, e.fishery_id, e.species_id, e.expansion_category_id,
       e.catch_count, e.tag_checked_count, e.snout_count, e.mark_checked_count,
       e.expansion_factor_qty, e.awareness_qty, adj.adj8, adj.adj3, adj.adj4
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
LEFT JOIN adj ON adj.expansion_id = e.id
