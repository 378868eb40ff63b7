-- Expansion factor of every in-scope category 1 stratum from stored pools and adjustments.
WITH strata AS (
  SELECT e.* FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
), padj AS (
  SELECT a.pooled_expansion_id,
         max(CASE WHEN t.code = '8' THEN a.adjustment_qty END) AS adj8,
         max(CASE WHEN t.code = '3' THEN a.adjustment_qty END) AS adj3,
         max(CASE WHEN t.code = '4' THEN a.adjustment_qty END) AS adj4
  FROM pooled_adjustment a JOIN result_type_lut t ON a.result_type_id = t.id GROUP BY a.pooled_expansion_id
), eadj AS (
  SELECT a.expansion_id,
         max(CASE WHEN t.code = '8' THEN a.adjustment_qty END) AS adj8,
         max(CASE WHEN t.code = '3' THEN a.adjustment_qty END) AS adj3,
         max(CASE WHEN t.code = '4' THEN a.adjustment_qty END) AS adj4
  FROM expansion_adjustment a JOIN result_type_lut t ON a.result_type_id = t.id GROUP BY a.expansion_id
), pooled_inputs AS (
  SELECT s.id AS expansion_id, s.pooled_expansion_id, p.pooled_catch_count AS catch_count,
         p.pooled_tag_checked_count AS tag_checked_count, s.awareness_qty, a.adj8, a.adj3, a.adj4
  FROM strata s JOIN pooled_expansion p ON p.id = s.pooled_expansion_id
  LEFT JOIN padj a ON a.pooled_expansion_id = s.pooled_expansion_id
  WHERE s.pooled_data_indicator
), unpooled_inputs AS (
  SELECT s.id AS expansion_id, s.pooled_expansion_id, s.catch_count, s.tag_checked_count, s.awareness_qty,
         a.adj8, a.adj3, a.adj4
  FROM strata s LEFT JOIN eadj a ON a.expansion_id = s.id
  WHERE s.pooled_data_indicator = false AND s.catch_count > 0 AND s.tag_checked_count > 0
), inputs AS (
  SELECT * FROM pooled_inputs UNION ALL SELECT * FROM unpooled_inputs
), fnd AS (
  SELECT expansion_id, catch_count, tag_checked_count,
         CAST(coalesce(adj8, 1) * 1000 AS HUGEINT) * CAST(coalesce(adj3, 1) * 1000 AS HUGEINT)
           * CAST(coalesce(adj4, 1) * 1000 AS HUGEINT) * CAST(catch_count AS HUGEINT) AS n,
         1000 * CAST(tag_checked_count AS HUGEINT)
           + (CAST(catch_count AS HUGEINT) - tag_checked_count) * CAST(coalesce(awareness_qty, 0) * 1000 AS HUGEINT) AS den_units
  FROM inputs
), fqr AS (
  SELECT *, n // (10000 * den_units) AS q, n % (10000 * den_units) AS r, 10000 * den_units AS d
  FROM fnd WHERE catch_count > 0 AND tag_checked_count > 0 AND den_units > 0
), factors AS (
  SELECT expansion_id,
         CAST(CASE WHEN n >= 999900 * d THEN 9999
                   ELSE CAST(q + CASE WHEN 2*r > d OR (2*r = d AND q % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01
              END AS DECIMAL(6,2)) AS expansion_factor_qty
  FROM fqr
)
SELECT * FROM factors
