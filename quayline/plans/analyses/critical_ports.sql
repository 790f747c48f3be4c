-- The 6 most congested ports above 0.6.
SELECT CAST(row_number() OVER (ORDER BY congestion_index DESC, _ord) AS BIGINT) AS position, _ord,
  replace(port_name, 'Port of ', '') AS short_name, congestion_index
FROM port_index WHERE congestion_index > 0.6 ORDER BY congestion_index DESC, _ord LIMIT 6
