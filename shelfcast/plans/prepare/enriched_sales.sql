-- Every sale with its product, client and depot attributes.
-- uses: client_dimension, product_dimension, sales_without_nans
SELECT s.*, short_name, pieces, weight,
       round_even(weight / nullif(pieces, 0) * 10, 0) / 10 AS weight_per_piece,
       client_name, client_type, state
FROM sales_without_nans s
LEFT JOIN product_dimension p ON s.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN client_dimension c ON s.client_id IS NOT DISTINCT FROM c.client_id
LEFT JOIN depots d ON s.depot_id IS NOT DISTINCT FROM d.depot_id
