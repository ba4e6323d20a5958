-- The sales history once every message of the feed is applied.
WITH winners AS (
    SELECT * FROM sales_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1
),
merged AS (
    SELECT * FROM weekly_sales WHERE row_id NOT IN (SELECT row_id FROM sales_feed)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at, received_at, cancelled) FROM winners WHERE NOT cancelled
)
SELECT * REPLACE (
    if(sold_amount::VARCHAR LIKE '%nan', NULL, sold_amount) AS sold_amount,
    if(returned_amount::VARCHAR LIKE '%nan', NULL, returned_amount) AS returned_amount)
FROM merged
