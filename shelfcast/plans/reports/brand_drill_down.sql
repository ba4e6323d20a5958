-- The first 20 sales of the leading brand.
-- uses: brand_sales
SELECT row_number() OVER (ORDER BY row_id, short_name, pieces, weight)::INTEGER AS rank_no,
       row_id, product_id, short_name, pieces, weight, client_type
FROM brand_sales
QUALIFY rank_no <= 20
