-- Every usable record of every upload notice.
SELECT notice_id, received_at, bucket_name, object_key, event_time
FROM (
    SELECT notice_id, received_at,
           record ->> '$.s3.bucket.name' AS bucket_name,
           try(url_decode(replace(record ->> '$.s3.object.key', '+', ' '))) AS object_key,
           try_cast(record ->> '$.eventTime' AS TIMESTAMP) AS event_time
    FROM (SELECT *, unnest(json_extract(try_cast(payload AS JSON), '$.Records[*]')) AS record FROM upload_notices)
)
WHERE bucket_name <> '' AND object_key <> '' AND event_time IS NOT NULL
