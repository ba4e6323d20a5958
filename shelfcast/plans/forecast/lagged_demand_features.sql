-- For every sale and request, the demand of its pair, product and client in the weeks before its own.
WITH asked AS (
    SELECT 'sale' AS source, row_id AS source_id, week, client_id, product_id FROM weekly_sales
    UNION ALL
    SELECT 'request', request_id, week, client_id, product_id FROM forecast_requests
), known AS (
    SELECT week, client_id, product_id, demand FROM weekly_sales WHERE demand IS NOT NULL
)
SELECT source, source_id, a.week, coalesce(pair_rows, 0)::BIGINT AS pair_rows, pair_mean, last_week, last_mean,
       (SELECT avg(demand) FROM known k
        WHERE k.week < a.week AND k.product_id IS NOT DISTINCT FROM a.product_id) AS product_mean,
       (SELECT avg(demand) FROM known k
        WHERE k.week < a.week AND k.client_id IS NOT DISTINCT FROM a.client_id) AS client_mean
FROM asked a, LATERAL (
    SELECT sum(n) AS pair_rows, sum(total) / sum(n) AS pair_mean, max(past_week) AS last_week,
           arg_max(total / n, past_week) AS last_mean
    FROM (
        SELECT k.week AS past_week, count(*) AS n, sum(demand) AS total FROM known k
        WHERE k.week < a.week AND k.client_id IS NOT DISTINCT FROM a.client_id
          AND k.product_id IS NOT DISTINCT FROM a.product_id
        GROUP BY k.week
    )
)
