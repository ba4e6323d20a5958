-- The gaps in each training column as joined and after each imputation stage.
-- uses: enriched_sales, weights_filled_by_name, training_table
WITH gaps AS (
    SELECT 'joined' AS stage, count(*) - count(COLUMNS(*)) FROM enriched_sales
    UNION ALL BY NAME
    SELECT 'by_name' AS stage, count(*) - count(COLUMNS(*)) FROM weights_filled_by_name
    UNION ALL BY NAME
    SELECT 'by_type' AS stage, count(*) - count(COLUMNS(*)) FROM training_table
)
SELECT stage, column_name, n_missing, n_missing > 0 AS any_missing
FROM gaps
UNPIVOT (n_missing FOR column_name IN (
    week, short_name, client_type, pieces, weight, weight_per_piece, state, demand))
