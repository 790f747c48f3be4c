WITH f AS (
  SELECT CAST(regr_count(congestion_index, annual_teu_millions) AS BIGINT) AS n,
    CASE WHEN regr_sxx(congestion_index, annual_teu_millions) > 0 AND regr_syy(congestion_index, annual_teu_millions) > 0
      THEN regr_sxy(congestion_index, annual_teu_millions) / sqrt(regr_sxx(congestion_index, annual_teu_millions) * regr_syy(congestion_index, annual_teu_millions)) END AS r
  FROM port_index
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
-- Pearson r and p-value between container volume and congestion.
SELECT n, r, p_value, p_value < 0.05 AS significant FROM p
