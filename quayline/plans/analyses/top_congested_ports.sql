-- The 5 most congested ports with short names.
SELECT CAST(row_number() OVER (ORDER BY congestion_index DESC, _ord) AS BIGINT) AS position, _ord, port_name,
  replace(port_name, 'Port of ', '') AS short_name, congestion_index, annual_teu_millions
FROM port_index WHERE congestion_index IS NOT NULL ORDER BY congestion_index DESC, _ord LIMIT 5
