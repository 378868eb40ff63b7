-- Final streamed factors: unpooled category 1 strata of any scope, from their distinct recovered fish.
WITH strata AS (
  SELECT e.* FROM expansion e
  WHERE e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
    AND e.pooled_data_indicator = false AND e.catch_count > 0 AND e.tag_checked_count > 0
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, t.code FROM recovery_fish r JOIN result_type_lut t ON r.result_type_id = t.id
), c AS (
  SELECT s.id AS expansion_id, s.catch_count, s.tag_checked_count, s.awareness_qty,
    CAST(count(CASE WHEN code='1' THEN 1 END) AS HUGEINT) AS t1, CAST(count(CASE WHEN code='2' THEN 1 END) AS HUGEINT) AS t2,
    CAST(count(CASE WHEN code='3' THEN 1 END) AS HUGEINT) AS t3, CAST(count(CASE WHEN code='4' THEN 1 END) AS HUGEINT) AS t4,
    CAST(count(CASE WHEN code='7' THEN 1 END) AS HUGEINT) AS t7, CAST(count(CASE WHEN code='8' THEN 1 END) AS HUGEINT) AS t8,
    CAST(count(CASE WHEN code='9' THEN 1 END) AS HUGEINT) AS t9
  FROM strata s LEFT JOIN fish ON fish.expansion_id = s.id
  GROUP BY s.id, s.catch_count, s.tag_checked_count, s.awareness_qty
), nd AS (
  SELECT *, t8 AS n8, t1+t2+t3+t4+t7+t9 AS d8, t3 AS n3, t1+t4+t7+t9 AS d3, t4 AS n4, t1+t7+t9 AS d4 FROM c
), adjs AS (
  SELECT expansion_id, catch_count, tag_checked_count, awareness_qty,
    CAST(CASE WHEN n8 > 0 AND d8 > 0 THEN CAST((1000*(d8+n8)) // d8 + CASE WHEN 2*((1000*(d8+n8)) % d8) > d8 OR (2*((1000*(d8+n8)) % d8) = d8 AND ((1000*(d8+n8)) // d8) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.001 ELSE 1 END AS DECIMAL(7,3)) AS adj8,
    CAST(CASE WHEN n3 > 0 AND d3 > 0 THEN CAST((1000*(d3+n3)) // d3 + CASE WHEN 2*((1000*(d3+n3)) % d3) > d3 OR (2*((1000*(d3+n3)) % d3) = d3 AND ((1000*(d3+n3)) // d3) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.001 ELSE 1 END AS DECIMAL(7,3)) AS adj3,
    CAST(CASE WHEN n4 > 0 AND d4 > 0 THEN CAST((1000*(d4+n4)) // d4 + CASE WHEN 2*((1000*(d4+n4)) % d4) > d4 OR (2*((1000*(d4+n4)) % d4) = d4 AND ((1000*(d4+n4)) // d4) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.001 ELSE 1 END AS DECIMAL(7,3)) AS adj4
  FROM nd
), inputs AS (SELECT * FROM adjs)
, fnd AS (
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
SELECT a.expansion_id, a.adj8, a.adj3, a.adj4, f.expansion_factor_qty
FROM adjs a LEFT JOIN factors f ON f.expansion_id = a.expansion_id
