-- Ports closed within 100 km of every port, their volume, and the nearest uncongested port beyond.
WITH p AS (
  SELECT _ord, port_name, radians(latitude) AS la, radians(longitude) AS lo, congestion_index AS c, annual_teu_millions AS teu,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AS placed
  FROM port_index
  QUALIFY row_number() OVER (PARTITION BY port_name, country ORDER BY _ord) = 1
), pairs AS (
  SELECT a._ord, a.port_name, b._ord AS other, b.port_name AS other_name, b.c, b.teu,
    2 * 6371.0 * asin(least(1.0, sqrt(sin((b.la - a.la) / 2) ^ 2 + cos(a.la) * cos(b.la) * sin((b.lo - a.lo) / 2) ^ 2))) AS km
  FROM p a JOIN p b ON a.placed AND b.placed
), closed AS (
  SELECT _ord, port_name, count(*) AS n_closed, coalesce(sum(teu), 0) AS teu_closed_millions
  FROM pairs WHERE km <= 100 GROUP BY _ord, port_name
), beyond AS (
  SELECT _ord, other AS next_ord, other_name AS next_port_name, km AS distance_km
  FROM pairs WHERE km > 100 AND c <= 0.6
  QUALIFY row_number() OVER (PARTITION BY _ord ORDER BY round(km, 6), other) = 1
)
SELECT closed.*, next_ord, next_port_name, distance_km FROM closed LEFT JOIN beyond USING (_ord)
