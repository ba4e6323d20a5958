-- Sum, mean and root mean square of each measure per week and depot.
-- uses: sales_without_nans
WITH measured AS (
    SELECT week, depot_id,
           unnest(['sold_units', 'sold_amount', 'returned_units', 'returned_amount', 'demand']) AS column_name,
           unnest([sold_units, sold_amount, returned_units, returned_amount, demand]) AS amount
    FROM sales_without_nans
), summarised AS (
    SELECT week, depot_id, column_name, unnest(['sum', 'mean', 'rms']) AS aggregate_name,
           count(*) AS n_rows, count(*) - count(amount) AS n_missing,
           unnest([sum(amount), avg(amount), sqrt(avg(amount * amount))]) AS known_value
    FROM measured
    GROUP BY week, depot_id, column_name
)
SELECT *, CASE WHEN n_missing = 0 THEN known_value END AS strict_value FROM summarised
