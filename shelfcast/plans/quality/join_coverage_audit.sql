-- The sales that each raw lookup table leaves unmatched or multiplies.
WITH matches AS (
    SELECT 'client_list' AS lookup_name, client_id AS id, demand,
           (SELECT count(*) FROM client_list c WHERE c.client_id IS NOT DISTINCT FROM s.client_id) AS n
    FROM weekly_sales s
    UNION ALL
    SELECT 'products', product_id, demand,
           (SELECT count(*) FROM products p WHERE p.product_id IS NOT DISTINCT FROM s.product_id)
    FROM weekly_sales s
    UNION ALL
    SELECT 'depots', depot_id, demand,
           (SELECT count(*) FROM depots d WHERE d.depot_id IS NOT DISTINCT FROM s.depot_id)
    FROM weekly_sales s
)
SELECT lookup_name,
       count(*) FILTER (n = 0) AS unmatched_sales,
       count(DISTINCT [id]) FILTER (n = 0) AS unmatched_ids,
       coalesce(sum(demand) FILTER (n = 0), 0)::BIGINT AS unmatched_demand,
       count(*) FILTER (n > 1) AS multiplied_sales,
       coalesce(sum(n - 1) FILTER (n > 1), 0)::BIGINT AS extra_rows
FROM (VALUES ('client_list'), ('products'), ('depots')) lookups (lookup_name)
LEFT JOIN matches USING (lookup_name)
GROUP BY lookup_name
