-- Final streamed counts: every stratum (any scope) with at least one counted distinct fish.
WITH fish AS (
  SELECT DISTINCT r.id, r.expansion_id, t.code FROM recovery_fish r LEFT JOIN result_type_lut t ON r.result_type_id = t.id
), c AS (
  SELECT e.id AS expansion_id,
    CAST(count(CASE WHEN code='1' THEN 1 END) AS BIGINT) AS t1, CAST(count(CASE WHEN code='2' THEN 1 END) AS BIGINT) AS t2,
    CAST(count(CASE WHEN code='3' THEN 1 END) AS BIGINT) AS t3, CAST(count(CASE WHEN code='4' THEN 1 END) AS BIGINT) AS t4,
    CAST(count(CASE WHEN code='7' THEN 1 END) AS BIGINT) AS t7, CAST(count(CASE WHEN code='8' THEN 1 END) AS BIGINT) AS t8,
    CAST(count(CASE WHEN code='9' THEN 1 END) AS BIGINT) AS t9
  FROM expansion e JOIN fish ON fish.expansion_id = e.id GROUP BY e.id
)
SELECT * FROM c WHERE t1 + t2 + t3 + t4 + t7 + t8 + t9 > 0
