-- Every sale's place when the history is sorted by week, then by source order.
SELECT row_id, row_number() OVER (ORDER BY week NULLS LAST, row_id) AS seq_no,
       week, client_id, product_id, demand
FROM weekly_sales
