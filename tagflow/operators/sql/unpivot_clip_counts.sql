-- Four clip-status rows per in-scope stratum that has classified fish.
WITH strata AS (
  SELECT e.id FROM expansion e
  JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
), fish AS (
  SELECT DISTINCT r.id, r.expansion_id,
         CASE WHEN starts_with(m.code, '5') THEN 1 WHEN starts_with(m.code, '0') THEN 2
              WHEN starts_with(m.code, '9') THEN 3 WHEN m.code = 'UNDT' THEN 4 END AS st
  FROM recovery_fish r JOIN mark_lut m ON r.external_mark_id = m.id
), statuses AS (
  SELECT * FROM (VALUES (1, '10d5f216-9aae-d69d-c1cd-0328a78882b6'), (2, 'eae99399-1099-68d5-f945-b5c718c25863'),
                        (3, 'f51588fd-6825-f13c-015a-bacf6916996c'), (4, 'ea8ab482-d1e1-55cb-44d9-3342c8156f53')) v(st, sid)
), classified AS (
  SELECT DISTINCT s.id FROM strata s JOIN fish ON fish.expansion_id = s.id WHERE fish.st IS NOT NULL
)
SELECT c.id AS expansion_id, v.sid AS adipose_clip_status_id,
       CAST((SELECT count(*) FROM fish WHERE fish.expansion_id = c.id AND fish.st = v.st) AS BIGINT) AS fish_count
FROM classified c, statuses v
