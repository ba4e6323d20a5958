-- Every catalogue row, with its name split into short name, pieces and grams.
SELECT product_id,
       product_name,
       regexp_extract(product_name, '^[^0-9]*') AS short_name,
       nullif(regexp_extract(product_name, '([0-9]+)p ', 1), '')::DOUBLE AS pieces,
       nullif(regexp_extract(product_name, '[0-9]+(Kg|g) '), '') AS weight_token,
       regexp_extract(weight_token, '[0-9]+')::DOUBLE
           * CASE WHEN weight_token LIKE '%Kg ' THEN 1000 ELSE 1 END AS weight
FROM products
