-- uses: titled_rows, cleaned_rows
WITH titles AS (
    SELECT DISTINCT unnest([typed.supplier_name, typed.warehouse_city, typed.transport_mode]) AS raw_text,
                    unnest([supplier_name, warehouse_city, transport_mode]) AS titled
    FROM titled_rows
),
uses AS (
    SELECT *, count(*) AS uses
    FROM (
        SELECT unnest(['supplier_name', 'warehouse_city', 'transport_mode']) AS field_name,
               unnest([typed.supplier_name, typed.warehouse_city, typed.transport_mode]) AS raw_text,
               unnest([supplier_name, warehouse_city, transport_mode]) AS clean_text
        FROM cleaned_rows
        WHERE upload_id IS NULL
    )
    GROUP BY ALL
)
SELECT field_name, clean_text, sum(uses)::BIGINT AS row_count, count(*) AS spellings,
       coalesce(sum(uses) FILTER (titled <> clean_text), 0)::BIGINT AS replaced_rows,
       first(raw_text ORDER BY uses DESC, raw_text) AS commonest_spelling
FROM uses JOIN titles USING (raw_text)
GROUP BY field_name, clean_text
