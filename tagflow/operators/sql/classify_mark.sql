-- Clip status of each mark code.
SELECT id, code,
       CAST(CASE WHEN starts_with(code, '5') THEN 1 WHEN starts_with(code, '0') THEN 2
                 WHEN starts_with(code, '9') THEN 3 WHEN code = 'UNDT' THEN 4 END AS INTEGER) AS clip_status
FROM mark_lut
