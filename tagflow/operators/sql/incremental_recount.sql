-- Result-type counts over all distinct fish of strata with a fish entered after the default cutoff.
WITH touched AS (
  SELECT DISTINCT r.expansion_id FROM recovery_fish r JOIN expansion e ON e.id = r.expansion_id
  WHERE r.lab_entry_datetime > TIMESTAMP '2024-01-01 00:00:00'
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id, t.code
  FROM recovery_fish r JOIN touched USING (expansion_id) LEFT JOIN result_type_lut t ON r.result_type_id = t.id
)
SELECT expansion_id,
  CAST(count(CASE WHEN code='1' THEN 1 END) AS BIGINT) AS t1, CAST(count(CASE WHEN code='2' THEN 1 END) AS BIGINT) AS t2,
  CAST(count(CASE WHEN code='3' THEN 1 END) AS BIGINT) AS t3, CAST(count(CASE WHEN code='4' THEN 1 END) AS BIGINT) AS t4,
  CAST(count(CASE WHEN code='7' THEN 1 END) AS BIGINT) AS t7, CAST(count(CASE WHEN code='8' THEN 1 END) AS BIGINT) AS t8,
  CAST(count(CASE WHEN code='9' THEN 1 END) AS BIGINT) AS t9
FROM fish GROUP BY expansion_id
