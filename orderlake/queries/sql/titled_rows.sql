-- Every raw row with its hand-typed columns trimmed and title-cased. The row as typed is kept in the struct "typed".
-- uses: raw_rows
SELECT
    raw_rows AS typed,
    * EXCLUDE (supplier_name, product_name, category, warehouse_city, carrier, transport_mode, order_status,
               payment_terms, buyer_name, priority, inspection_status, remarks),
    list_reduce(
        list_transform(
            regexp_extract_all(
                regexp_replace(
                    COLUMNS(['supplier_name', 'product_name', 'category', 'warehouse_city', 'carrier', 'transport_mode',
                             'order_status', 'payment_terms', 'buyer_name', 'priority', 'inspection_status',
                             'remarks']),
                    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda word: upper(word[1]) || lower(word[2:])),
        lambda text, word: text || word, '')
FROM raw_rows
