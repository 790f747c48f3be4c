-- Dropped trade rows with the first rule that drops them.
WITH g AS (SELECT count(*) FILTER (WHERE trade_value_usd <= 0) > 0 AS any_bad FROM trade_flows),
t AS (
  SELECT *, CASE
    WHEN (SELECT any_bad FROM g) AND NOT coalesce(trade_value_usd > 0, false) THEN 'value'
    WHEN NOT coalesce(year IN (2021, 2022, 2023, 2024), false) THEN 'year'
    WHEN coalesce(reporter_iso = partner_iso, false) THEN 'self_trade' END AS rule
  FROM trade_flows
)
SELECT _ord, rule FROM t WHERE rule IS NOT NULL
UNION ALL
SELECT _ord, 'duplicate' AS rule FROM t WHERE rule IS NULL
QUALIFY row_number() OVER (PARTITION BY year, reporter, partner, flow ORDER BY _ord) > 1
