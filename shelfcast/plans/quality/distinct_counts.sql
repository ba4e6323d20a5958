-- The number of distinct values in each id column of the sales; null counts as one.
SELECT unnest(['depot_id', 'channel_id', 'route_id', 'client_id', 'product_id']) AS column_name,
       unnest([count(DISTINCT [depot_id]), count(DISTINCT [channel_id]), count(DISTINCT [route_id]),
               count(DISTINCT [client_id]), count(DISTINCT [product_id])]) AS n_distinct,
       count(*) AS n_rows
FROM weekly_sales
