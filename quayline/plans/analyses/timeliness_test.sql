WITH m AS (SELECT median(lpi_score)::DOUBLE AS med FROM country_scores),
g AS (
  SELECT CASE WHEN lpi_score >= (SELECT med FROM m) THEN 'high' WHEN lpi_score < (SELECT med FROM m) THEN 'low' END AS grp, timeliness
  FROM country_scores
),
s AS (
  SELECT count(timeliness) FILTER (WHERE grp = 'high') AS n_high, count(timeliness) FILTER (WHERE grp = 'low') AS n_low,
    avg(timeliness) FILTER (WHERE grp = 'high') AS mean_high, avg(timeliness) FILTER (WHERE grp = 'low') AS mean_low,
    coalesce(var_pop(timeliness) FILTER (WHERE grp = 'high') * count(timeliness) FILTER (WHERE grp = 'high'), 0)
      + coalesce(var_pop(timeliness) FILTER (WHERE grp = 'low') * count(timeliness) FILTER (WHERE grp = 'low'), 0) AS ss
  FROM g
), t AS (
  SELECT *, n_high + n_low - 2 AS v,
    CASE WHEN n_high >= 1 AND n_low >= 1 AND n_high + n_low - 2 >= 1 AND ss > 0
      THEN (mean_high - mean_low) / sqrt(ss / (n_high + n_low - 2) * (1.0 / n_high + 1.0 / n_low)) END AS t_stat
  FROM s
), th AS (
  SELECT *, atan(abs(t_stat) / sqrt(v)) AS th FROM t
), p AS (
  -- Two-sided Student p from the finite series for integer degrees of freedom.
  SELECT *, CASE WHEN t_stat IS NOT NULL THEN
      1 - sin(th) * (SELECT sum(exp(lgamma((k + 1) / 2.0) - lgamma(k / 2.0 + 1)) * pow(cos(th), k))
                     FROM range(CAST(v % 2 AS BIGINT), CAST(v - 1 AS BIGINT), 2) r(k)) / sqrt(pi())
        - CASE WHEN v % 2 = 1 THEN 2 * th / pi() ELSE 0 END END AS p_value
  FROM th
)
-- Pooled two-sample t-test of timeliness, high against low scores.
SELECT (SELECT med FROM m) AS median_score, n_high, n_low, mean_high, mean_low, t_stat, p_value, p_value < 0.05 AS significant FROM p
