-- Every sale, once per catalogue row of its product.
-- uses: sales_without_nans, product_dimension
SELECT s.*, short_name, pieces, weight
FROM sales_without_nans s
LEFT JOIN product_dimension p ON s.product_id IS NOT DISTINCT FROM p.product_id
