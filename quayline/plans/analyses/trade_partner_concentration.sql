-- Export partners, total, top partner share and HHI per reporter and year of cleaned trade.
WITH ct AS (
WITH g AS (SELECT count(*) FILTER (WHERE trade_value_usd <= 0) > 0 AS any_bad FROM trade_flows),
k AS (
  SELECT * FROM trade_flows
  WHERE (NOT (SELECT any_bad FROM g) OR trade_value_usd > 0)
    AND year IN (2021, 2022, 2023, 2024)
    AND NOT coalesce(reporter_iso = partner_iso, false)
),
b AS (
  SELECT year, reporter, partner,
    coalesce(arg_min_null(trade_value_usd, _ord) FILTER (WHERE flow = 'Export'), 0.0) AS e,
    coalesce(arg_min_null(trade_value_usd, _ord) FILTER (WHERE flow = 'Import'), 0.0) AS i
  FROM k WHERE flow IN ('Export', 'Import') AND reporter IS NOT NULL AND partner IS NOT NULL
  GROUP BY ALL
)
SELECT k._ord, k.year, k.reporter, k.reporter_iso, k.partner, k.partner_iso, k.flow, k.trade_value_usd,
  (round_even((k.trade_value_usd / 1e9::DOUBLE) * 1000.0, 0) / 1000.0) AS trade_value_billion,
  CASE WHEN k.trade_value_usd > 0 AND k.trade_value_usd <= 1e9 THEN 'Faible'
       WHEN k.trade_value_usd > 1e9 AND k.trade_value_usd <= 1e10 THEN 'Modéré'
       WHEN k.trade_value_usd > 1e10 AND k.trade_value_usd <= 5e10 THEN 'Fort'
       WHEN k.trade_value_usd > 5e10 THEN 'Très fort' END AS trade_intensity,
  round_even((b.e - b.i), 0) AS trade_balance,
  (round_even((b.i / (b.e + b.i + 1.0)) * 1000.0, 0) / 1000.0) AS dependency_ratio
FROM k LEFT JOIN b ON k.year = b.year AND k.reporter = b.reporter AND k.partner = b.partner
QUALIFY row_number() OVER (PARTITION BY k.year, k.reporter, k.partner, k.flow ORDER BY k._ord) = 1
), pp AS (
  SELECT year, reporter, partner, sum(trade_value_usd) AS v FROM ct
  WHERE flow = 'Export' AND reporter IS NOT NULL AND partner IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), top AS (
  SELECT year, reporter, partner AS top_partner FROM pp
  QUALIFY row_number() OVER (PARTITION BY year, reporter ORDER BY v DESC NULLS LAST, partner) = 1
), agg AS (
  SELECT year, reporter, CAST(count(*) AS BIGINT) AS n_partners, sum(v) AS exports_usd, max(v) AS top_v, sum(v * v) AS sq
  FROM pp GROUP BY ALL
)
SELECT agg.year, agg.reporter, n_partners, exports_usd, top.top_partner,
  CASE WHEN exports_usd <> 0 THEN top_v / exports_usd END AS top_share,
  CASE WHEN exports_usd <> 0 THEN sq / (exports_usd * exports_usd) END AS hhi
FROM agg JOIN top ON agg.year = top.year AND agg.reporter = top.reporter
