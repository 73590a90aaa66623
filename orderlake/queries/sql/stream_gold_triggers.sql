-- uses: silver_job_events
SELECT * EXCLUDE (run_state) FROM silver_job_events WHERE run_state = 'SUCCEEDED'
