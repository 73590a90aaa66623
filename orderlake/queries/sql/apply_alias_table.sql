-- uses: dated_rows
WITH entries AS (
    SELECT
        field_name || '=' || list_reduce(
            list_transform(
                regexp_extract_all(
                    regexp_replace(variant_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                    '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
                lambda word: upper(word[1]) || lower(word[2:])),
            lambda text, word: text || word, '') AS variant,
        first(canonical_text ORDER BY added_at DESC NULLS LAST, canonical_text) AS replacement
    FROM name_aliases
    WHERE field_name IS NOT NULL AND variant_text IS NOT NULL AND canonical_text IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT * EXCLUDE (typed, upload_id, uploaded_at, sheet_row, known) REPLACE (
    coalesce(known['supplier_name=' || supplier_name], supplier_name) AS supplier_name,
    coalesce(known['product_name=' || product_name], product_name) AS product_name,
    coalesce(known['category=' || category], category) AS category,
    coalesce(known['warehouse_city=' || warehouse_city], warehouse_city) AS warehouse_city,
    coalesce(known['carrier=' || carrier], carrier, 'Unknown') AS carrier,
    coalesce(known['transport_mode=' || transport_mode], transport_mode) AS transport_mode,
    coalesce(known['order_status=' || order_status], order_status) AS order_status,
    coalesce(known['payment_terms=' || payment_terms], payment_terms) AS payment_terms,
    coalesce(known['buyer_name=' || buyer_name], buyer_name) AS buyer_name,
    coalesce(known['priority=' || priority], priority) AS priority,
    coalesce(known['inspection_status=' || inspection_status], inspection_status, 'Pending') AS inspection_status,
    coalesce(known['remarks=' || remarks], remarks, 'No Remarks') AS remarks,
    coalesce(shipping_cost, 0) AS shipping_cost)
FROM (SELECT *, (SELECT map(list(variant), list(replacement)) FROM entries) AS known FROM dated_rows)
WHERE upload_id IS NULL
