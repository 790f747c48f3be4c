-- Rows and mean transits under the normal, blockage and Houthi flags per waterway.
SELECT waterway, CAST(count(*) AS BIGINT) AS n_rows,
  avg(total_transits) FILTER (WHERE event_flag = 'Normal') AS mean_normal,
  avg(total_transits) FILTER (WHERE event_flag = 'Ever Given Blockage') AS mean_blockage,
  avg(total_transits) FILTER (WHERE event_flag = 'Houthi Crisis') AS mean_houthi
FROM waterway_transits GROUP BY waterway
