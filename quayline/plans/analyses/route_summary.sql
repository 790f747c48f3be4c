-- Routes, mean distance and the count and share of High risk.
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(distance_km) AS mean_distance,
  CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS n_high,
  count(*) FILTER (WHERE risk_level = 'High') * 100.0 / count(*) AS pct_high
FROM route_legs
