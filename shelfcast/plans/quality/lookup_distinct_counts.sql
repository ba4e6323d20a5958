-- The distinct ids, names and categories of the three dimensions; null counts as one value.
-- uses: client_dimension, product_dimension
SELECT 'clients' AS lookup_name, unnest(['client_id', 'client_name', 'client_type']) AS column_name,
       unnest([count(DISTINCT [client_id]), count(DISTINCT [client_name]),
               count(DISTINCT [client_type])]) AS n_distinct,
       count(*) AS n_rows
FROM client_dimension
UNION ALL
SELECT 'products', unnest(['product_id', 'short_name']),
       unnest([count(DISTINCT [product_id]), count(DISTINCT [short_name])]), count(*)
FROM product_dimension
UNION ALL
SELECT 'depots', unnest(['depot_id', 'town', 'state']),
       unnest([count(DISTINCT [depot_id]), count(DISTINCT [town]), count(DISTINCT [state])]), count(*)
FROM depots
