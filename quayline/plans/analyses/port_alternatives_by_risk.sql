-- The 3 nearest ports of each city by cleaned road distance, skipping ports with any Critique listing.
WITH cr AS (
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
), cp AS (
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
), risk AS (
  SELECT port_name AS start_port, max(risk_score) AS port_risk_score,
    coalesce(bool_or(risk_category = 'Critique'), false) AS blocked
  FROM cp WHERE port_name IS NOT NULL GROUP BY port_name
)
SELECT cr.destination_city,
  CAST(row_number() OVER (PARTITION BY cr.destination_city ORDER BY cr.distance_km, cr.start_port) AS BIGINT) AS choice,
  cr.start_port, cr.distance_km, cr.duration_hours, risk.port_risk_score
FROM cr LEFT JOIN risk ON cr.start_port = risk.start_port
WHERE cr.destination_city IS NOT NULL AND cr.start_port IS NOT NULL AND cr.distance_km IS NOT NULL AND NOT coalesce(risk.blocked, false)
QUALIFY choice <= 3
