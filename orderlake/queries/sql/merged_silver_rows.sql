-- Silver, without lineage, after the follow-up sheets are merged into it.
-- uses: silver_rows, winning_rows
SELECT *, NULL::BIGINT AS upload_id FROM silver_rows ANTI JOIN winning_rows USING (order_id)
UNION ALL
SELECT * FROM winning_rows
