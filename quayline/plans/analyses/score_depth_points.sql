WITH dp AS (
  SELECT iso3, avg(CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS mean_depth FROM port_index WHERE iso3 IS NOT NULL GROUP BY iso3
  HAVING avg(CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL
), pts AS (
  SELECT c._ord, c.country, c.iso3, c.lpi_score, dp.mean_depth FROM country_scores c JOIN dp ON c.iso3 = dp.iso3
)
-- Country rows with the mean parsed depth of their ports.
SELECT * FROM pts
