-- The features of every forecast request, from the history's means and codes.
-- uses: imputation_means, category_levels
WITH described AS (
    SELECT request_id, week, short_name, client_type, state, coalesce(pieces, 1) AS pieces,
           coalesce(weight, n.fill_weight, t.fill_weight) AS grams
    FROM forecast_requests r
    LEFT JOIN product_dimension p ON r.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN client_dimension c ON r.client_id IS NOT DISTINCT FROM c.client_id
    LEFT JOIN depots d ON r.depot_id IS NOT DISTINCT FROM d.depot_id
    LEFT JOIN imputation_means n ON n.stage = 'by_name' AND n.group_value IS NOT DISTINCT FROM short_name
    LEFT JOIN imputation_means t ON t.stage = 'by_type' AND t.group_value IS NOT DISTINCT FROM client_type
)
SELECT request_id, coalesce(week, -1) AS week, coalesce(n.code, -1) AS short_name_code,
       coalesce(t.code, -1) AS client_type_code, pieces, coalesce(grams, -1) AS weight,
       coalesce(round_even(grams / nullif(pieces, 0) * 10, 0) / 10, -1) AS weight_per_piece,
       coalesce(s.code, -1) AS state_code
FROM described
LEFT JOIN category_levels n ON n.feature = 'short_name' AND n.level_text = short_name
LEFT JOIN category_levels t ON t.feature = 'client_type' AND t.level_text = client_type
LEFT JOIN category_levels s ON s.feature = 'state' AND s.level_text = state
