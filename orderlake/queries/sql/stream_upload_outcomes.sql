-- uses: announced_uploads, silver_job_events
SELECT upload.bucket_name, upload.object_key, upload.event_time, count(DISTINCT run_id) AS runs,
       CASE WHEN bool_or(run_state = 'SUCCEEDED') THEN 'loaded'
            WHEN bool_or(run_state IN ('FAILED', 'TIMEOUT', 'STOPPED')) THEN 'failed'
            WHEN count(event_id) > 0 THEN 'unfinished' ELSE 'not_started' END AS outcome,
       min(job.event_time) FILTER (run_state = 'SUCCEEDED') AS loaded_at
FROM announced_uploads AS upload
LEFT JOIN silver_job_events AS job
    ON job.bucket_name = upload.bucket_name AND job.object_key = upload.object_key
   AND job.event_time BETWEEN upload.event_time AND upload.event_time + INTERVAL 1 HOUR
GROUP BY upload.bucket_name, upload.object_key, upload.event_time
