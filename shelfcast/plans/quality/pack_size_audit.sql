-- The product names with a misread pack size, once per issue, and their sales.
-- uses: product_dimension
WITH issues AS (
    SELECT DISTINCT product_id, product_name, unnest([
        CASE WHEN coalesce(short_name, '') = '' THEN 'no_short_name' END,
        CASE WHEN pieces = 0 THEN 'zero_pieces' END,
        CASE WHEN pieces IS NULL AND regexp_matches(product_name, '(?i)[0-9]p([^a-z]|$)') THEN 'unread_pieces' END,
        CASE WHEN regexp_matches(product_name, '[0-9][.,][0-9]+(Kg|g) ') THEN 'decimal_weight' END,
        CASE WHEN len(regexp_extract_all(product_name, '[0-9](Kg|g) ')) > 1 THEN 'several_weights' END,
        CASE WHEN weight IS NULL AND regexp_matches(product_name, '(?i)[0-9]k?g([^a-z]|$)') THEN 'unread_weight' END,
        CASE WHEN weight IS NULL AND regexp_matches(product_name, '(?i)[0-9]ml([^a-z]|$)') THEN 'volume_only' END
    ]) AS issue
    FROM product_dimension
)
SELECT issue, p.product_id, product_name, count(row_id) AS n_sales,
       coalesce(sum(demand), 0)::BIGINT AS total_demand
FROM issues p LEFT JOIN weekly_sales s ON s.product_id IS NOT DISTINCT FROM p.product_id
WHERE issue IS NOT NULL
GROUP BY issue, p.product_id, product_name
