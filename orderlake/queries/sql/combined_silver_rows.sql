-- Silver, without lineage, as built from the history and the follow-up sheets together.
-- uses: enriched_rows
SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at, sheet_row) FROM enriched_rows
