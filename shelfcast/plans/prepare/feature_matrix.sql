-- The training table in numbers; -1 stands for a missing feature.
-- uses: training_table
SELECT row_id,
       if(week IS NULL, -1, dense_rank() OVER (ORDER BY week))::INTEGER AS week_code,
       if(short_name IS NULL, -1, dense_rank() OVER (ORDER BY short_name))::INTEGER AS short_name_code,
       if(client_type IS NULL, -1, dense_rank() OVER (ORDER BY client_type))::INTEGER AS client_type_code,
       pieces,
       coalesce(weight, -1) AS weight,
       coalesce(weight_per_piece, -1) AS weight_per_piece,
       if(state IS NULL, -1, dense_rank() OVER (ORDER BY state))::INTEGER AS state_code,
       demand
FROM training_table
