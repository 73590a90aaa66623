-- The distinct state changes of the Silver job.
SELECT DISTINCT event_id, event_time, detail.run_id, detail.run_state, detail.bucket_name, detail.object_key
FROM job_events
WHERE event_source = 'aws.glue' AND detail_type = 'Glue Job State Change' AND detail.job_name = 'Orders-Silver-ETL'
