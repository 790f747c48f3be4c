-- One profile per country code of the cleaned scores.
WITH cl AS (
WITH c AS (
  SELECT _ord, rank, country, iso3, CASE WHEN lpi_score < 1 THEN 1.0 WHEN lpi_score > 5 THEN 5.0 ELSE lpi_score END AS lpi_score, CASE WHEN customs < 1 THEN 1.0 WHEN customs > 5 THEN 5.0 ELSE customs END AS customs, CASE WHEN infrastructure < 1 THEN 1.0 WHEN infrastructure > 5 THEN 5.0 ELSE infrastructure END AS infrastructure, CASE WHEN logistics_quality < 1 THEN 1.0 WHEN logistics_quality > 5 THEN 5.0 ELSE logistics_quality END AS logistics_quality, CASE WHEN tracking_tracing < 1 THEN 1.0 WHEN tracking_tracing > 5 THEN 5.0 ELSE tracking_tracing END AS tracking_tracing, CASE WHEN timeliness < 1 THEN 1.0 WHEN timeliness > 5 THEN 5.0 ELSE timeliness END AS timeliness, CASE WHEN international_shipments < 1 THEN 1.0 WHEN international_shipments > 5 THEN 5.0 ELSE international_shipments END AS international_shipments
  FROM country_scores
), mu AS (SELECT avg(lpi_score) AS m FROM c)
SELECT _ord, rank, country, iso3, lpi_score, customs, infrastructure, logistics_quality, tracking_tracing, timeliness, international_shipments,
  CASE WHEN lpi_score > 0 AND lpi_score <= 2.5 THEN 'Très faible'
       WHEN lpi_score > 2.5 AND lpi_score <= 3.0 THEN 'Faible'
       WHEN lpi_score > 3.0 AND lpi_score <= 3.5 THEN 'Moyen'
       WHEN lpi_score > 3.5 AND lpi_score <= 4.0 THEN 'Bon'
       WHEN lpi_score > 4.0 AND lpi_score <= 5.1 THEN 'Excellent' END AS lpi_category,
  (round_even((infrastructure * 0.30::DOUBLE + logistics_quality * 0.25::DOUBLE + timeliness * 0.25::DOUBLE + customs * 0.20::DOUBLE) * 1000.0, 0) / 1000.0) AS resilience_score,
  CAST(CASE WHEN lpi_score >= (SELECT m FROM mu) THEN 1 ELSE 0 END AS BIGINT) AS above_world_avg
FROM c
QUALIFY row_number() OVER (PARTITION BY country, iso3 ORDER BY _ord) = 1
), cpo AS (
WITH p AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS max_depth) FROM port_index
), med AS (SELECT median(max_depth)::DOUBLE AS m FROM p),
f AS (
  SELECT _ord, port_name, country, iso3, harbor_size, latitude, longitude,
    coalesce(max_depth, (SELECT m FROM med)) AS max_depth, congestion_index, annual_teu_millions,
    CAST(CASE WHEN regexp_replace(anchorage, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS anchorage,
    CAST(CASE WHEN regexp_replace(drydock, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS drydock,
    CAST(CASE WHEN regexp_replace(railway, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS railway
  FROM p
), mx AS (SELECT max(max_depth) AS d FROM f),
s AS (
  SELECT f.*,
    (round_even(((1.0 - max_depth / (SELECT d FROM mx)) * 0.40::DOUBLE + congestion_index * 0.60::DOUBLE) * 1000.0, 0) / 1000.0) AS risk_score,
    (round_even(((max_depth / (SELECT d FROM mx)) * 0.5::DOUBLE + anchorage * 0.2::DOUBLE + drydock * 0.15::DOUBLE + railway * 0.15::DOUBLE) * 1000.0, 0) / 1000.0) AS infrastructure_score
  FROM f
)
SELECT _ord, port_name, country, iso3, harbor_size, latitude, longitude, max_depth, congestion_index, annual_teu_millions,
  anchorage, drydock, railway, risk_score,
  CASE WHEN risk_score > 0 AND risk_score <= 0.3 THEN 'Faible'
       WHEN risk_score > 0.3 AND risk_score <= 0.5 THEN 'Modéré'
       WHEN risk_score > 0.5 AND risk_score <= 0.7 THEN 'Élevé'
       WHEN risk_score > 0.7 AND risk_score <= 1.01 THEN 'Critique' END AS risk_category,
  infrastructure_score
FROM s
QUALIFY row_number() OVER (PARTITION BY port_name, country ORDER BY _ord) = 1
), ct AS (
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
), cro AS (
WITH g AS (SELECT count(*) FILTER (WHERE distance_km <= 0) > 0 AS any_bad FROM route_legs),
k AS (SELECT * FROM route_legs WHERE NOT (SELECT any_bad FROM g) OR distance_km > 0),
s AS (
  SELECT *, CASE WHEN duration_minutes <> 0 THEN (round_even((distance_km / (duration_minutes / 60.0)) * 10.0, 0) / 10.0) END AS speed FROM k
),
fx AS (
  SELECT * REPLACE (CASE WHEN coalesce(duration_minutes = 0 OR speed < 10 OR speed > 150, false)
      THEN round_even((distance_km / 70.0 * 60.0), 0) ELSE duration_minutes END AS duration_minutes)
  FROM s
)
SELECT _ord, start_port, destination_city, country_iso, distance_km, duration_minutes, risk_level,
  CASE WHEN duration_minutes <> 0 THEN (round_even((distance_km / (duration_minutes / 60.0)) * 10.0, 0) / 10.0) END AS speed_kmh,
  (round_even((duration_minutes / 60.0) * 100.0, 0) / 100.0) AS duration_hours,
  round_even((distance_km * 2.1::DOUBLE), 0) AS cost_estimate_usd,
  (round_even((distance_km * 0.062::DOUBLE) * 10.0, 0) / 10.0) AS co2_kg,
  CASE WHEN distance_km < 100 THEN 'Court (<100km)' WHEN distance_km < 500 THEN 'Moyen (100-500km)' ELSE 'Long (>500km)' END AS corridor
FROM fx
QUALIFY row_number() OVER (PARTITION BY start_port, destination_city ORDER BY _ord) = 1
), c AS (
  SELECT iso3, arg_min_null(lpi_score, _ord) AS lpi_score, arg_min_null(resilience_score, _ord) AS resilience_score
  FROM cl WHERE iso3 IS NOT NULL GROUP BY iso3
), p AS (SELECT iso3, count(*) AS np, avg(risk_score) AS mr FROM cpo WHERE iso3 IS NOT NULL GROUP BY iso3),
r AS (SELECT country_iso AS iso3, count(*) AS nr, count(*) FILTER (WHERE risk_level = 'High') AS nh FROM cro WHERE country_iso IS NOT NULL GROUP BY 1),
e AS (SELECT reporter_iso AS iso3, sum(trade_value_usd) AS ex FROM ct WHERE reporter_iso IS NOT NULL AND flow = 'Export' GROUP BY 1)
SELECT c.iso3, c.lpi_score, c.resilience_score, CAST(coalesce(p.np, 0) AS BIGINT) AS n_ports, p.mr AS mean_port_risk,
  CAST(coalesce(r.nr, 0) AS BIGINT) AS n_routes, CASE WHEN coalesce(r.nr, 0) > 0 THEN r.nh * 100.0 / r.nr END AS pct_high_risk,
  coalesce(e.ex, 0.0) AS exports_usd
FROM c LEFT JOIN p USING (iso3) LEFT JOIN r USING (iso3) LEFT JOIN e USING (iso3)
