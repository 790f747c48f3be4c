WITH g AS (SELECT count(*) FILTER (WHERE trade_value_usd <= 0) > 0 AS any_bad FROM trade_flows),
k AS (
  SELECT * FROM trade_flows
  WHERE (NOT (SELECT any_bad FROM g) OR trade_value_usd > 0)
    AND year IN (2021, 2022, 2023, 2024)
    AND NOT coalesce(reporter_iso = partner_iso, false)
),
-- Balance per (year, reporter, partner): first export against first import, absent sides as 0.
b AS (
  SELECT year, reporter, partner,
    coalesce(arg_min_null(trade_value_usd, _ord) FILTER (WHERE flow = 'Export'), 0.0) AS export_usd,
    coalesce(arg_min_null(trade_value_usd, _ord) FILTER (WHERE flow = 'Import'), 0.0) AS import_usd
  FROM k WHERE flow IN ('Export', 'Import') AND reporter IS NOT NULL AND partner IS NOT NULL
  GROUP BY ALL
)
SELECT year, reporter, partner, export_usd, import_usd,
  round_even((export_usd - import_usd), 0) AS trade_balance,
  (round_even((import_usd / (export_usd + import_usd + 1.0)) * 1000.0, 0) / 1000.0) AS dependency_ratio
FROM b
