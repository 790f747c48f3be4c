-- Export and import totals per year, in trillions.
SELECT year, flow, coalesce(sum(trade_value_usd), 0.0) / 1e12 AS total_trillion
FROM trade_flows WHERE year IS NOT NULL AND flow IN ('Export', 'Import') GROUP BY year, flow
