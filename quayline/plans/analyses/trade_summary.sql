-- Rows, mean value in billions and the top exporter over all years.
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(trade_value_usd) / 1e9 AS mean_value_billion,
  (SELECT reporter FROM trade_flows WHERE flow = 'Export' AND reporter IS NOT NULL GROUP BY reporter
   ORDER BY coalesce(sum(trade_value_usd), 0.0) DESC, reporter LIMIT 1) AS top_exporter
FROM trade_flows
