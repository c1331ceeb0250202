SELECT DISTINCT who_id, who_region FROM facts
