-- The 3 nearest ports of each city by cleaned road distance.
SELECT destination_city, CAST(row_number() OVER (PARTITION BY destination_city ORDER BY distance_km, start_port) AS BIGINT) AS choice,
  start_port, distance_km, duration_hours, cost_estimate_usd
FROM (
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
) cr WHERE destination_city IS NOT NULL AND start_port IS NOT NULL AND distance_km IS NOT NULL
QUALIFY choice <= 3
