SELECT obs_id, city_id, dt, temp, load_run_id, process_end_time AS committed_at
FROM weather_silver JOIN load_log ON id = load_run_id AND status = 'COMPLETED'
