-- Morocco's 5 largest export partners over all years, in billions.
WITH t AS (
  SELECT partner, coalesce(sum(trade_value_usd), 0.0) AS total FROM trade_flows
  WHERE reporter = 'Morocco' AND flow = 'Export' AND partner IS NOT NULL GROUP BY partner
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, partner) AS BIGINT) AS position, partner, total / 1e9 AS exports_billion
FROM t ORDER BY total DESC, partner LIMIT 5
