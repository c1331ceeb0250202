SELECT m.*, c.change_id AS last_change_id FROM merged m LEFT JOIN last_changes c USING (uuid)
