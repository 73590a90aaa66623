-- The Silver table without its two lineage columns.
-- uses: enriched_rows
SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at, sheet_row) FROM enriched_rows WHERE upload_id IS NULL
