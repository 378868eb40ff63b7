-- Inserts, updates and deletes that make both stored adjustment tables hold the recomputed values above 1.
WITH cand AS (
  SELECT e.* FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
  WHERE e.expansion_category_id IN ('183cb1b9-01c4-598e-a0c7-5bee2f17f632', '83426204-edf2-b98e-7f31-26b3944217cc')
), owners AS (
  SELECT DISTINCT 'pool' AS owner_kind, pooled_expansion_id AS owner_id FROM cand WHERE pooled_expansion_id IS NOT NULL
  UNION ALL
  SELECT 'stratum', id FROM cand WHERE pooled_expansion_id IS NULL
), members AS (
  SELECT 'pool' AS owner_kind, m.pooled_expansion_id AS owner_id, m.id AS expansion_id
  FROM expansion m WHERE m.pooled_expansion_id IN (SELECT owner_id FROM owners WHERE owner_kind = 'pool')
  UNION ALL
  SELECT 'stratum', owner_id, owner_id FROM owners WHERE owner_kind = 'stratum'
), counts AS (
  SELECT mb.owner_kind, mb.owner_id,
    CAST(coalesce(sum(CASE WHEN t.code='1' THEN r.recovery_count END), 0) AS HUGEINT) AS t1,
    CAST(coalesce(sum(CASE WHEN t.code='2' THEN r.recovery_count END), 0) AS HUGEINT) AS t2,
    CAST(coalesce(sum(CASE WHEN t.code='3' THEN r.recovery_count END), 0) AS HUGEINT) AS t3,
    CAST(coalesce(sum(CASE WHEN t.code='4' THEN r.recovery_count END), 0) AS HUGEINT) AS t4,
    CAST(coalesce(sum(CASE WHEN t.code='7' THEN r.recovery_count END), 0) AS HUGEINT) AS t7,
    CAST(coalesce(sum(CASE WHEN t.code='8' THEN r.recovery_count END), 0) AS HUGEINT) AS t8,
    CAST(coalesce(sum(CASE WHEN t.code='9' THEN r.recovery_count END), 0) AS HUGEINT) AS t9
  FROM members mb JOIN recovery_result r ON r.expansion_id = mb.expansion_id
  LEFT JOIN result_type_lut t ON r.result_type_id = t.id
  GROUP BY mb.owner_kind, mb.owner_id
), nd AS (
  SELECT owner_kind, owner_id, t3 + t4 + t8 AS lost_total,
         t8 AS n8, t1+t2+t3+t4+t7+t9 AS d8,
         t3 AS n3, t1+t4+t7+t9 AS d3,
         t4 AS n4, t1+t7+t9 AS d4
  FROM counts
), q AS (
  SELECT *, (1000*(d8+n8)) // d8 AS q8, (1000*(d8+n8)) % d8 AS r8,
            (1000*(d3+n3)) // d3 AS q3, (1000*(d3+n3)) % d3 AS r3,
            (1000*(d4+n4)) // d4 AS q4, (1000*(d4+n4)) % d4 AS r4
  FROM (SELECT owner_kind, owner_id, lost_total, n8, n3, n4,
               CASE WHEN d8 > 0 THEN d8 ELSE 1 END AS d8, d8 AS raw_d8,
               CASE WHEN d3 > 0 THEN d3 ELSE 1 END AS d3, d3 AS raw_d3,
               CASE WHEN d4 > 0 THEN d4 ELSE 1 END AS d4, d4 AS raw_d4 FROM nd)
), adj AS (
  SELECT owner_kind, owner_id, lost_total,
    CAST(CASE WHEN n8 > 0 AND raw_d8 > 0 THEN CAST(q8 + CASE WHEN 2*r8 > d8 OR (2*r8 = d8 AND q8 % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.001 ELSE 1 END AS DECIMAL(7,3)) AS adj8,
    CAST(CASE WHEN n3 > 0 AND raw_d3 > 0 THEN CAST(q3 + CASE WHEN 2*r3 > d3 OR (2*r3 = d3 AND q3 % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.001 ELSE 1 END AS DECIMAL(7,3)) AS adj3,
    CAST(CASE WHEN n4 > 0 AND raw_d4 > 0 THEN CAST(q4 + CASE WHEN 2*r4 > d4 OR (2*r4 = d4 AND q4 % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.001 ELSE 1 END AS DECIMAL(7,3)) AS adj4
  FROM q
), stored AS (
  SELECT 'pool' AS owner_kind, pooled_expansion_id AS owner_id, id, result_type_id, adjustment_qty FROM pooled_adjustment
  UNION ALL
  SELECT 'stratum', expansion_id, id, result_type_id, adjustment_qty FROM expansion_adjustment
), cur AS (
  SELECT s.* FROM stored s JOIN owners o ON s.owner_kind = o.owner_kind AND s.owner_id = o.owner_id
), newlong AS (
  SELECT a.owner_kind, a.owner_id, t.id AS result_type_id,
         CASE t.code WHEN '8' THEN a.adj8 WHEN '3' THEN a.adj3 ELSE a.adj4 END AS new_qty
  FROM adj a, result_type_lut t WHERE t.code IN ('3','4','8')
), adjtypes AS (
  SELECT id FROM result_type_lut WHERE code IN ('3','4','8')
), purged AS (
  SELECT o.owner_kind, o.owner_id FROM owners o
  WHERE NOT EXISTS (SELECT 1 FROM adj a WHERE a.owner_kind = o.owner_kind AND a.owner_id = o.owner_id AND a.lost_total > 0)
), targets AS (
  SELECT * FROM newlong WHERE new_qty > 1
), pairs AS (
  SELECT coalesce(c.owner_kind, t.owner_kind) AS owner_kind, coalesce(c.owner_id, t.owner_id) AS owner_id,
         coalesce(c.result_type_id, t.result_type_id) AS result_type_id,
         c.id, c.adjustment_qty AS old_qty, t.new_qty
  FROM cur c FULL OUTER JOIN targets t
    ON c.owner_kind = t.owner_kind AND c.owner_id = t.owner_id AND c.result_type_id = t.result_type_id
), acts AS (
  SELECT p.*, CASE
     WHEN p.id IS NULL THEN 'insert'
     WHEN p.result_type_id IN (SELECT id FROM adjtypes) AND p.new_qty IS NULL THEN 'delete'
     WHEN p.result_type_id IN (SELECT id FROM adjtypes) AND p.old_qty IS DISTINCT FROM p.new_qty THEN 'update'
     WHEN p.result_type_id NOT IN (SELECT id FROM adjtypes)
          AND EXISTS (SELECT 1 FROM purged u WHERE u.owner_kind = p.owner_kind AND u.owner_id = p.owner_id) THEN 'delete'
  END AS action
  FROM pairs p
)
SELECT action, owner_kind, owner_id, result_type_id, old_qty, new_qty FROM acts WHERE action IS NOT NULL
