-- uses: cleaned_rows
SELECT DISTINCT * EXCLUDE (typed, upload_id, uploaded_at, sheet_row) FROM cleaned_rows WHERE upload_id IS NULL
