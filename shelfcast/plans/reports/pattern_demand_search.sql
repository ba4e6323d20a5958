-- Sales per pair of a product pattern and a client pattern.
-- uses: product_dimension, client_dimension
WITH pairs AS (
    FROM (VALUES ('Nito|Atole'), ('^(Pan|Bollo) '), ('Lim[oó]n')) AS p(product_pattern),
         (VALUES ('TIENDITA|ABARROTES'), ('^(LA|EL|LOS) '), ('^OXXO'), ('SUPER[^#]*#[0-9]+')) AS c(client_pattern)
), named AS (
    SELECT s.client_id, demand, short_name, client_name
    FROM weekly_sales s
    JOIN product_dimension p ON s.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN client_dimension c ON s.client_id IS NOT DISTINCT FROM c.client_id
), tested AS (
    SELECT *, regexp_matches(client_name, client_pattern) AS counts
    FROM pairs LEFT JOIN named ON regexp_matches(short_name, product_pattern)
)
SELECT product_pattern, client_pattern, count(*) FILTER (counts) AS n_sales,
       count(DISTINCT [client_id]) FILTER (counts) AS n_clients,
       coalesce(sum(demand) FILTER (counts), 0)::BIGINT AS total_demand,
       100 * total_demand / nullif(sum(demand), 0) AS pct
FROM tested
GROUP BY product_pattern, client_pattern
