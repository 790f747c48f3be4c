-- Ten-bin histograms of the five headline columns.
WITH
v AS (SELECT 'country_scores' AS dataset, 'lpi_score' AS column_name, lpi_score::DOUBLE AS x FROM country_scores WHERE lpi_score IS NOT NULL UNION ALL SELECT 'port_index' AS dataset, 'congestion_index' AS column_name, congestion_index::DOUBLE AS x FROM port_index WHERE congestion_index IS NOT NULL UNION ALL SELECT 'trade_flows' AS dataset, 'trade_value_usd' AS column_name, trade_value_usd::DOUBLE AS x FROM trade_flows WHERE trade_value_usd IS NOT NULL UNION ALL SELECT 'waterway_transits' AS dataset, 'total_transits' AS column_name, total_transits::DOUBLE AS x FROM waterway_transits WHERE total_transits IS NOT NULL UNION ALL SELECT 'route_legs' AS dataset, 'distance_km' AS column_name, distance_km::DOUBLE AS x FROM route_legs WHERE distance_km IS NOT NULL),
rg AS (
  SELECT dataset, column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY dataset, column_name
), rw AS (SELECT *, (hi - lo) / 10.0 AS w FROM rg),
pl AS (
  SELECT v.dataset, v.column_name, (SELECT count(*) FROM range(1, 10) e(j) WHERE rw.lo + j * rw.w <= v.x) AS bin
  FROM v JOIN rw USING (dataset, column_name)
), c AS (SELECT dataset, column_name, bin, count(*) AS n FROM pl GROUP BY ALL)
SELECT rw.dataset, rw.column_name, CAST(b.i AS BIGINT) AS bin, rw.lo + b.i * rw.w AS bin_lo, rw.lo + (b.i + 1) * rw.w AS bin_hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM rw CROSS JOIN range(0, 10) b(i) LEFT JOIN c ON c.dataset = rw.dataset AND c.column_name = rw.column_name AND c.bin = b.i
