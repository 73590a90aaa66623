-- uses: announced_uploads
SELECT bucket_name, object_key, event_time, count(DISTINCT notice_id) AS deliveries,
       min(received_at) AS first_received_at,
       max(workbook_id) AS workbook_id
FROM announced_uploads
LEFT JOIN (SELECT workbook_id, bucket_name, object_key, uploaded_at AS event_time FROM order_workbooks)
    USING (bucket_name, object_key, event_time)
GROUP BY ALL
