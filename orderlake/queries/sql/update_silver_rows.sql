-- Silver, without lineage, as built from the follow-up sheets alone.
-- uses: enriched_rows
SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at, sheet_row) FROM enriched_rows WHERE upload_id IS NOT NULL
