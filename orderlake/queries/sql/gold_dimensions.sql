-- uses: dimension_keys
SELECT *, bool_and(repeated_keys = 0) OVER () AS published
FROM (
    SELECT table_name, coalesce(sum(uses), 0)::BIGINT AS row_count, count(uses) AS distinct_keys,
           count(*) FILTER (uses > 1) AS repeated_keys
    FROM unnest(['dim_supplier', 'dim_product', 'dim_warehouse', 'dim_date']) AS built(table_name)
    LEFT JOIN (SELECT dimension, key_value, count(*) AS uses FROM dimension_keys GROUP BY ALL) ON dimension = table_name
    GROUP BY table_name
)
