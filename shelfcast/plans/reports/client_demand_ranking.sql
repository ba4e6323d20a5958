-- Every client, ranked by demand.
SELECT row_number() OVER (ORDER BY sum(demand) DESC NULLS LAST, client_id) AS rank_no,
       client_id, sum(demand)::BIGINT AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (), 0) AS pct
FROM weekly_sales
GROUP BY client_id
