-- The sales history with null in place of NaN. The test is on the text, because DuckDB may answer
-- isnan() from Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(sold_amount::VARCHAR LIKE '%nan', NULL, sold_amount) AS sold_amount,
    if(returned_amount::VARCHAR LIKE '%nan', NULL, returned_amount) AS returned_amount)
FROM weekly_sales
