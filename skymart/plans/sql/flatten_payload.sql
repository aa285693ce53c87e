SELECT * EXCLUDE (load_run_id, created_on, created_by) FROM flat_bronze
