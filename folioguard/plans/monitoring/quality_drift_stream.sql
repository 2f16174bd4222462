SELECT * EXCLUDE (in_last_day) FROM $gate_hours WHERE in_last_day IS NULL
