SELECT uuid, i.change_id AS insert_id, c.change_id AS correction_id, c.change_kind,
       if(c.change_kind = 'update', c.confirmed::BIGINT - i.confirmed, NULL) AS confirmed_change
FROM distinct_changes i JOIN distinct_changes c USING (uuid)
WHERE i.change_kind = 'insert' AND c.change_kind IN ('update', 'delete') AND c.change_id > i.change_id
  AND c.changed_at BETWEEN i.changed_at AND i.changed_at + INTERVAL 48 HOUR
