-- Stored marks the recount updates or deletes, stamped with the run time (the default run time is used).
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
), empty AS (
  SELECT id FROM strata EXCEPT SELECT id FROM classified
), newc AS (
  SELECT c.id AS expansion_id, v.sid AS adipose_clip_status_id,
         (SELECT count(*) FROM fish WHERE fish.expansion_id = c.id AND fish.st = v.st) AS new_count
  FROM classified c, statuses v
), dtag AS (
  SELECT id AS checked_tag_id, expansion_id FROM checked_tag WHERE detected_id = 'd1c29275-0f2c-41cf-98a6-9ce738459b59'
), stored AS (
  SELECT d.expansion_id, m.adipose_clip_status_id, m.id AS checked_mark_id, m.fish_count AS old_count
  FROM checked_mark m JOIN dtag d ON m.checked_tag_id = d.checked_tag_id
  WHERE d.expansion_id IN (SELECT id FROM classified)
), pairs AS (
  SELECT coalesce(n.expansion_id, s.expansion_id) AS expansion_id,
         coalesce(n.adipose_clip_status_id, s.adipose_clip_status_id) AS adipose_clip_status_id,
         s.checked_mark_id, s.old_count, coalesce(n.new_count, 0) AS new_count
  FROM newc n FULL OUTER JOIN stored s
    ON n.expansion_id = s.expansion_id AND n.adipose_clip_status_id = s.adipose_clip_status_id
), acts AS (
  SELECT *, CASE WHEN checked_mark_id IS NULL AND new_count > 0 THEN 'insert'
                 WHEN checked_mark_id IS NOT NULL AND new_count = 0 THEN 'delete'
                 WHEN checked_mark_id IS NOT NULL AND old_count IS DISTINCT FROM new_count THEN 'update' END AS action
  FROM pairs
), changed AS (
  SELECT checked_mark_id AS id FROM acts WHERE action IN ('update', 'delete')
  UNION
  SELECT m.id FROM checked_mark m JOIN dtag d ON m.checked_tag_id = d.checked_tag_id
  WHERE d.expansion_id IN (SELECT id FROM empty)
)
SELECT m.id AS checked_mark_id, m.checked_tag_id, m.adipose_clip_status_id, m.fish_count,
       m.create_datetime, m.create_user, m.modify_datetime, m.modify_user,
       TIMESTAMP '2000-01-01 00:00:00' AS create_history_datetime
FROM checked_mark m WHERE m.id IN (SELECT id FROM changed)
