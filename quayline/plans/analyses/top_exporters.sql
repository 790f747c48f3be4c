-- The 10 largest exporters of 2023, in trillions.
WITH t AS (
  SELECT reporter, coalesce(sum(trade_value_usd), 0.0) AS total FROM trade_flows
  WHERE year = 2023 AND flow = 'Export' AND reporter IS NOT NULL GROUP BY reporter
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, reporter) AS BIGINT) AS position, reporter, total / 1e12 AS exports_trillion
FROM t ORDER BY total DESC, reporter LIMIT 10
