-- Cleaned ports per country code and observed risk category, zero-filled.
WITH cp AS (
WITH p AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS max_depth) FROM port_index
), med AS (SELECT median(max_depth)::DOUBLE AS m FROM p),
f AS (
  SELECT _ord, port_name, country, iso3, harbor_size, latitude, longitude,
    coalesce(max_depth, (SELECT m FROM med)) AS max_depth, congestion_index, annual_teu_millions,
    CAST(CASE WHEN regexp_replace(anchorage, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS anchorage,
    CAST(CASE WHEN regexp_replace(drydock, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS drydock,
    CAST(CASE WHEN regexp_replace(railway, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS BIGINT) AS railway
  FROM p
), mx AS (SELECT max(max_depth) AS d FROM f),
s AS (
  SELECT f.*,
    (round_even(((1.0 - max_depth / (SELECT d FROM mx)) * 0.40::DOUBLE + congestion_index * 0.60::DOUBLE) * 1000.0, 0) / 1000.0) AS risk_score,
    (round_even(((max_depth / (SELECT d FROM mx)) * 0.5::DOUBLE + anchorage * 0.2::DOUBLE + drydock * 0.15::DOUBLE + railway * 0.15::DOUBLE) * 1000.0, 0) / 1000.0) AS infrastructure_score
  FROM f
)
SELECT _ord, port_name, country, iso3, harbor_size, latitude, longitude, max_depth, congestion_index, annual_teu_millions,
  anchorage, drydock, railway, risk_score,
  CASE WHEN risk_score > 0 AND risk_score <= 0.3 THEN 'Faible'
       WHEN risk_score > 0.3 AND risk_score <= 0.5 THEN 'Modéré'
       WHEN risk_score > 0.5 AND risk_score <= 0.7 THEN 'Élevé'
       WHEN risk_score > 0.7 AND risk_score <= 1.01 THEN 'Critique' END AS risk_category,
  infrastructure_score
FROM s
QUALIFY row_number() OVER (PARTITION BY port_name, country ORDER BY _ord) = 1
), k AS (SELECT iso3, risk_category FROM cp WHERE iso3 IS NOT NULL AND risk_category IS NOT NULL),
codes AS (SELECT DISTINCT iso3 FROM k), cats AS (SELECT DISTINCT risk_category FROM k)
SELECT codes.iso3, cats.risk_category,
  CAST((SELECT count(*) FROM k WHERE k.iso3 = codes.iso3 AND k.risk_category = cats.risk_category) AS BIGINT) AS n_ports
FROM codes CROSS JOIN cats
