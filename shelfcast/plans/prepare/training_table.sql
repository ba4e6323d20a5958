-- The model's attributes and label for every enriched sale, after both imputation stages.
-- uses: weights_filled_by_name
WITH filled AS (
    SELECT * REPLACE (round_even(coalesce(
        weight, sum(tenths) OVER same_type / (10 * count(tenths) OVER same_type)) * 10, 0) / 10 AS weight)
    FROM weights_filled_by_name
    WINDOW same_type AS (PARTITION BY client_type)
)
SELECT row_id, week, short_name, client_type, pieces, weight,
       round_even(weight / nullif(pieces, 0) * 10, 0) / 10 AS weight_per_piece, state, demand
FROM filled
