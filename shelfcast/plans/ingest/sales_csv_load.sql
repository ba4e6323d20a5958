-- The accepted lines of the delivered sales files, typed.
-- uses: validated_sales_lines
SELECT line_id, file_name, texts[1]::INTEGER AS week, texts[2]::BIGINT AS depot_id,
       texts[3]::BIGINT AS channel_id, texts[4]::BIGINT AS route_id, texts[5]::BIGINT AS client_id,
       texts[6]::BIGINT AS product_id, texts[7]::INTEGER AS sold_units,
       texts[8]::DOUBLE AS sold_amount, texts[9]::INTEGER AS returned_units,
       texts[10]::DOUBLE AS returned_amount, texts[11]::INTEGER AS demand
FROM validated_sales_lines
WHERE outcome = 'accepted'
