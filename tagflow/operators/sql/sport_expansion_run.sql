-- Awareness, adjustments and factors of unpooled category 1 strata in scopes with voluntary strata.
WITH awareness AS (
  WITH tags AS (
    SELECT r.expansion_id, count(DISTINCT r.id) AS tags
    FROM recovery_fish r JOIN result_type_lut t ON t.id = r.result_type_id
    WHERE t.code = '1' GROUP BY r.expansion_id
  ), strata AS (
    SELECT e.run_year, f.code AS fishery_code, s.cwt_species_code AS species_code, coalesce(tags.tags, 0) AS tags,
           e.catch_count, e.tag_checked_count,
           e.expansion_category_id = '83426204-edf2-b98e-7f31-26b3944217cc' AS voluntary,
           e.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
             AND e.catch_count IS NOT NULL AND e.tag_checked_count IS NOT NULL AS sampled
    FROM expansion e JOIN fishery_lut f ON f.id = e.fishery_id JOIN species_lut s ON s.id = e.species_id
    LEFT JOIN tags ON tags.expansion_id = e.id
  ), sums AS (
    SELECT run_year, fishery_code, species_code,
           CAST(coalesce(sum(tags) FILTER (voluntary), 0) AS HUGEINT) AS v, CAST(coalesce(sum(tags) FILTER (sampled), 0) AS HUGEINT) AS t,
           CAST(coalesce(sum(catch_count) FILTER (sampled), 0) AS HUGEINT) AS c,
           CAST(coalesce(sum(tag_checked_count) FILTER (sampled), 0) AS HUGEINT) AS s
    FROM strata GROUP BY run_year, fishery_code, species_code HAVING bool_or(voluntary)
  ), parts AS (
    SELECT *, 1000 * v * s AS n, t * (c - s) AS d FROM sums
  ), quotients AS (
    SELECT run_year, fishery_code, species_code, n // d AS q, n % d AS r, d FROM parts WHERE t > 0 AND s > 0 AND c > s
  )
  SELECT run_year, fishery_code, species_code, CAST(v AS BIGINT) AS voluntary_count, CAST(t AS BIGINT) AS sampled_count,
         CAST(CASE WHEN q IS NOT NULL THEN least(q + CASE WHEN 2*r > k.d OR (2*r = k.d AND q % 2 = 1) THEN 1 ELSE 0 END, 1000) * 0.001 END AS DECIMAL(7,3)) AS awareness_qty
  FROM parts LEFT JOIN quotients k USING (run_year, fishery_code, species_code)
), coded AS (
  SELECT e.*, f.code AS fishery_code, s.cwt_species_code AS species_code
  FROM expansion e JOIN fishery_lut f ON f.id = e.fishery_id JOIN species_lut s ON s.id = e.species_id
), strata AS (
  SELECT c.* EXCLUDE (awareness_qty), a.awareness_qty FROM coded c JOIN awareness a USING (run_year, fishery_code, species_code)
  WHERE c.expansion_category_id = '183cb1b9-01c4-598e-a0c7-5bee2f17f632'
    AND c.pooled_data_indicator = false AND c.catch_count > 0 AND c.tag_checked_count > 0
), sources AS (
  SELECT id AS expansion_id, id AS source_id FROM strata
  UNION ALL
  SELECT s.id, v.id FROM strata s JOIN coded v USING (run_year, fishery_code, species_code, time_period_number)
  WHERE s.awareness_qty > 0 AND v.expansion_category_id = '83426204-edf2-b98e-7f31-26b3944217cc'
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, t.code FROM recovery_fish r JOIN result_type_lut t ON r.result_type_id = t.id
), c AS (
  SELECT s.id AS expansion_id, s.catch_count, s.tag_checked_count, s.awareness_qty,
    CAST(count(*) FILTER (code = '1') AS HUGEINT) AS t1,
    CAST(count(*) FILTER (code = '2') AS HUGEINT) AS t2,
    CAST(count(*) FILTER (code = '3') AS HUGEINT) AS t3,
    CAST(count(*) FILTER (code = '4') AS HUGEINT) AS t4,
    CAST(count(*) FILTER (code = '7') AS HUGEINT) AS t7,
    CAST(count(*) FILTER (code = '8') AS HUGEINT) AS t8,
    CAST(count(*) FILTER (code = '9') AS HUGEINT) AS t9
  FROM strata s JOIN sources ON sources.expansion_id = s.id LEFT JOIN fish ON fish.expansion_id = sources.source_id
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
SELECT a.expansion_id, a.awareness_qty, a.adj8, a.adj3, a.adj4, f.expansion_factor_qty
FROM adjs a LEFT JOIN factors f ON f.expansion_id = a.expansion_id
