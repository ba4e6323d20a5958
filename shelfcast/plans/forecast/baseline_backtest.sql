-- The error, on the latest week, of the finest group mean that the earlier weeks offer.
-- uses: enriched_sales
WITH known AS (SELECT * FROM enriched_sales WHERE demand IS NOT NULL),
earlier AS (SELECT * FROM known WHERE week < (SELECT max(week) FROM known)),
scored AS (
    SELECT week, demand,
           (SELECT avg(demand) FROM earlier e
            WHERE e.client_id IS NOT DISTINCT FROM t.client_id
              AND e.product_id IS NOT DISTINCT FROM t.product_id) AS of_pair,
           (SELECT avg(demand) FROM earlier e WHERE e.product_id IS NOT DISTINCT FROM t.product_id) AS of_product,
           (SELECT avg(demand) FROM earlier e WHERE e.client_id IS NOT DISTINCT FROM t.client_id) AS of_client,
           (SELECT avg(demand) FROM earlier) AS overall
    FROM known t
    WHERE week = (SELECT max(week) FROM known)
)
SELECT week AS test_week,
       CASE WHEN of_pair IS NOT NULL THEN 'pair'
            WHEN of_product IS NOT NULL THEN 'product'
            WHEN of_client IS NOT NULL THEN 'client'
            ELSE 'overall' END AS basis,
       count(*) AS n_rows, avg(prediction - demand) AS bias, sqrt(avg((demand - prediction) ^ 2)) AS rmse,
       sqrt(avg((ln(1.0 + greatest(demand, 0)) - ln(1 + greatest(prediction, 0))) ^ 2)) AS rmsle
FROM (SELECT *, coalesce(of_pair, of_product, of_client, overall) AS prediction FROM scored)
GROUP BY test_week, basis
