WITH g AS (SELECT count(*) FILTER (WHERE distance_km <= 0) > 0 AS any_bad FROM route_legs),
k AS (SELECT * FROM route_legs WHERE NOT (SELECT any_bad FROM g) OR distance_km > 0),
s AS (
  SELECT *, CASE WHEN duration_minutes <> 0 THEN (round_even((distance_km / (duration_minutes / 60.0)) * 10.0, 0) / 10.0) END AS speed FROM k
)
-- Routes whose duration would be repaired, with the repaired duration.
SELECT _ord, start_port, destination_city, distance_km, duration_minutes, speed AS speed_kmh,
  round_even((distance_km / 70.0 * 60.0), 0) AS repaired_minutes
FROM s WHERE coalesce(duration_minutes = 0 OR speed < 10 OR speed > 150, false)
