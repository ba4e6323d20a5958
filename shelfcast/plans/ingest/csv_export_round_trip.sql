-- The exported columns of the enriched sales. In CSV, empty text and NA both mean a missing value.
-- uses: enriched_sales
SELECT row_id, week, nullif(nullif(client_name, ''), 'NA') AS client_name,
       nullif(nullif(short_name, ''), 'NA') AS short_name, weight,
       nullif(nullif(state, ''), 'NA') AS state, demand
FROM enriched_sales
