-- The Silver rows, without lineage, of each order's newest version in the follow-up sheets.
-- uses: enriched_rows
SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at, sheet_row), upload_id
FROM enriched_rows
WHERE upload_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
