-- uses: cleaned_rows, clean_orders
WITH raw AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM purchase_orders),
cleaned AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM cleaned_rows WHERE upload_id IS NULL),
kept AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_orders),
blank AS (SELECT count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END) AS "\0" FROM clean_orders)
SELECT *
FROM (UNPIVOT raw ON COLUMNS(*) INTO NAME field_name VALUE raw_nulls)
JOIN (UNPIVOT cleaned ON COLUMNS(*) INTO NAME field_name VALUE cleaned_nulls) USING (field_name)
JOIN (UNPIVOT kept ON COLUMNS(*) INTO NAME field_name VALUE silver_nulls) USING (field_name)
JOIN (UNPIVOT blank ON COLUMNS(*) INTO NAME field_name VALUE silver_empty) USING (field_name)
