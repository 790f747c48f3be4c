-- Port rows, mean congestion, ports above 0.6 and mean parsed depth.
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(congestion_index) AS mean_congestion,
  CAST(count(*) FILTER (WHERE congestion_index > 0.6) AS BIGINT) AS n_critical, avg(CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS mean_depth
FROM port_index
