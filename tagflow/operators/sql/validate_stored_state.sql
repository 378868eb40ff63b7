-- Stored rows that break references or the adjustment floor.
SELECT 'orphan_stratum' AS "check", 'recovery_result' AS table_name, expansion_id || ':' || result_type_id AS row_key
FROM recovery_result WHERE expansion_id NOT IN (SELECT id FROM expansion)
UNION ALL
SELECT 'orphan_stratum', 'checked_tag', id FROM checked_tag WHERE expansion_id NOT IN (SELECT id FROM expansion)
UNION ALL
SELECT 'orphan_stratum', 'expansion_adjustment', id FROM expansion_adjustment WHERE expansion_id NOT IN (SELECT id FROM expansion)
UNION ALL
SELECT 'orphan_tag', 'checked_mark', id FROM checked_mark WHERE checked_tag_id NOT IN (SELECT id FROM checked_tag)
UNION ALL
SELECT 'orphan_pool', 'pooled_adjustment', id FROM pooled_adjustment WHERE pooled_expansion_id NOT IN (SELECT id FROM pooled_expansion)
UNION ALL
SELECT 'null_count', 'recovery_result', expansion_id || ':' || result_type_id FROM recovery_result WHERE recovery_count IS NULL
UNION ALL
SELECT 'adjustment_floor', 'pooled_adjustment', id FROM pooled_adjustment WHERE adjustment_qty < 1
UNION ALL
SELECT 'adjustment_floor', 'expansion_adjustment', id FROM expansion_adjustment WHERE adjustment_qty < 1
