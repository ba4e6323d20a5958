-- Articles with the same short name, pieces and weight under several ids.
-- uses: product_dimension
WITH articles AS (
    SELECT DISTINCT short_name, pieces, weight, product_id
    FROM product_dimension
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
)
SELECT short_name, pieces, weight, count(DISTINCT product_id) AS n_ids, min(product_id) AS lowest_id,
       count(row_id) AS n_sales, coalesce(sum(demand), 0)::BIGINT AS total_demand
FROM articles LEFT JOIN weekly_sales USING (product_id)
GROUP BY short_name, pieces, weight
HAVING n_ids > 1
