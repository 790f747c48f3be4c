WITH p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS depth FROM port_index),
s AS (SELECT *, (round_even(((1.0 - depth / (SELECT max(depth) FROM p)) * 0.4::DOUBLE + congestion_index * 0.6::DOUBLE) * 1000.0, 0) / 1000.0) AS risk_score FROM p)
-- The 8 riskiest ports by the score on parsed, unimputed depths.
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, _ord) AS BIGINT) AS position, _ord, port_name, country, risk_score,
  replace(port_name, 'Port of ', '') || ' (' || country || ')' AS label,
  CAST(CASE WHEN risk_score > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS high_risk
FROM s WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, _ord LIMIT 8
