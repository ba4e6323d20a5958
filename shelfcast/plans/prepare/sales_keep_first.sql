-- The first row of every sale, with the number of its copies.
-- uses: sales_without_nans
SELECT *, count(*) OVER same_sale AS n_copies
FROM sales_without_nans
WINDOW same_sale AS (PARTITION BY week, depot_id, channel_id, route_id, client_id, product_id)
QUALIFY row_id = min(row_id) OVER same_sale
