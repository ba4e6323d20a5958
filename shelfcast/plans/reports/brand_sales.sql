-- The sales of the leading brand, with their client type.
-- uses: sales_with_product, client_dimension
SELECT s.*, client_type
FROM sales_with_product s
LEFT JOIN client_dimension c ON s.client_id IS NOT DISTINCT FROM c.client_id
WHERE contains(short_name, 'Nito')
