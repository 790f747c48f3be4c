WITH dp AS (
  SELECT iso3, avg(CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS mean_depth FROM port_index WHERE iso3 IS NOT NULL GROUP BY iso3
  HAVING avg(CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL
), pts AS (
  SELECT c._ord, c.country, c.iso3, c.lpi_score, dp.mean_depth FROM country_scores c JOIN dp ON c.iso3 = dp.iso3
),
f AS (
  SELECT CAST(regr_count(mean_depth, lpi_score) AS BIGINT) AS n,
    CASE WHEN regr_sxx(mean_depth, lpi_score) > 0 AND regr_syy(mean_depth, lpi_score) > 0
      THEN regr_sxy(mean_depth, lpi_score) / sqrt(regr_sxx(mean_depth, lpi_score) * regr_syy(mean_depth, lpi_score)) END AS r,
    CASE WHEN regr_sxx(mean_depth, lpi_score) > 0 THEN regr_slope(mean_depth, lpi_score) END AS slope,
    CASE WHEN regr_sxx(mean_depth, lpi_score) > 0 THEN regr_intercept(mean_depth, lpi_score) END AS intercept,
    min(lpi_score) FILTER (WHERE mean_depth IS NOT NULL) AS lo, max(lpi_score) FILTER (WHERE mean_depth IS NOT NULL) AS hi
  FROM pts
), tt AS (
  SELECT *, n - 2 AS v, CASE WHEN r IS NOT NULL AND n >= 3 AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t FROM f
), th AS (SELECT *, atan(abs(t) / sqrt(v)) AS th FROM tt),
p AS (
  SELECT *, CASE WHEN r IS NULL OR n < 3 THEN NULL WHEN abs(r) >= 1 THEN 0.0 ELSE
      1 - sin(th) * (SELECT sum(exp(lgamma((k + 1) / 2.0) - lgamma(k / 2.0 + 1)) * pow(cos(th), k))
                     FROM range(CAST(v % 2 AS BIGINT), CAST(v - 1 AS BIGINT), 2) r(k)) / sqrt(pi())
        - CASE WHEN v % 2 = 1 THEN 2 * th / pi() ELSE 0 END END AS p_value
  FROM th
)
-- Correlation test and least-squares line of mean depth on score.
SELECT n, r, p_value, p_value < 0.05 AS significant, slope, intercept FROM p
