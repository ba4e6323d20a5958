-- The demand of each state.
SELECT row_number() OVER (ORDER BY sum(demand) DESC NULLS LAST, state)::INTEGER AS rank_no,
       state, sum(demand)::BIGINT AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (), 0) AS pct
FROM weekly_sales s
LEFT JOIN depots d ON s.depot_id IS NOT DISTINCT FROM d.depot_id
GROUP BY state
