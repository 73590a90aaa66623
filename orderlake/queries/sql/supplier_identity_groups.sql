-- uses: cleaned_rows, silver_rows
WITH RECURSIVE sightings AS (
    SELECT DISTINCT supplier_id, nullif(regexp_replace(lower(supplier_name), '[^\pL\p{Nd}]', '', 'g'), '') AS name_key
    FROM cleaned_rows
    WHERE supplier_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.supplier_id AS source, other.supplier_id AS target
    FROM sightings AS one JOIN sightings AS other USING (name_key)
),
reach(supplier_id, reached) AS (
    SELECT supplier_id, supplier_id FROM sightings
    UNION
    SELECT supplier_id, target FROM reach JOIN links ON source = reached
)
SELECT supplier_id, group_id, count(*) OVER firm AS group_size, coalesce(sum(spend) OVER firm, 0) AS group_spend
FROM (SELECT supplier_id, min(reached) AS group_id FROM reach GROUP BY supplier_id)
LEFT JOIN (SELECT supplier_id, sum(procurement_cost) AS spend FROM silver_rows GROUP BY supplier_id) USING (supplier_id)
WINDOW firm AS (PARTITION BY group_id)
