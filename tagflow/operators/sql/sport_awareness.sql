-- Share of the unsampled catch's tags that anglers handed in, per scope with a voluntary stratum.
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
