-- uses: member_statements
WITH stated AS (FROM member_statements)
SELECT dimension, key_value, stated.member_name, stated.member_detail, stated.upload_id,
       CASE WHEN history.dimension IS NULL THEN 'inserted'
            WHEN stated.member_name IS DISTINCT FROM history.member_name
              OR stated.member_detail IS DISTINCT FROM history.member_detail THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM stated LEFT JOIN (SELECT * FROM stated WHERE upload_id IS NULL) AS history USING (dimension, key_value)
QUALIFY row_number() OVER (
    PARTITION BY dimension, key_value ORDER BY stated.uploaded_at DESC NULLS LAST, stated.upload_id DESC) = 1
