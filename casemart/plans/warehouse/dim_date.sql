SELECT DISTINCT date_id, year, month, day FROM facts
