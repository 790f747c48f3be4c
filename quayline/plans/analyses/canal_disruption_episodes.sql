-- Runs of crisis months per waterway, their lowest month, and the first later month back at the normal mean.
WITH d AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS date)
  FROM waterway_transits
), k AS (SELECT * FROM d WHERE date IS NOT NULL),
fl AS (SELECT waterway, bool_or(coalesce(abs(northbound + southbound - total_transits) > 5, false)) AS fix FROM k GROUP BY waterway),
rp AS (
  SELECT k._ord, waterway, strftime(date, '%Y-%m') AS ym, coalesce(event_flag = 'Normal', false) AS normal,
    CASE WHEN fix THEN northbound + southbound ELSE total_transits END AS t
  FROM k JOIN fl USING (waterway)
), nm AS (SELECT waterway, avg(t) FILTER (WHERE normal) AS m FROM rp GROUP BY waterway),
u AS (
  SELECT waterway, ym, normal, t, round_even(t / nullif(m, 0) * 1000.0, 0) / 1000.0 >= 1 AS recovered
  FROM rp JOIN nm USING (waterway)
  QUALIFY row_number() OVER (PARTITION BY waterway, ym ORDER BY _ord) = 1
),
-- Months of one run have the same number of normal months before them.
g AS (SELECT *, count(*) FILTER (WHERE normal) OVER (PARTITION BY waterway ORDER BY ym) AS run FROM u),
e AS (
  SELECT waterway, min(ym) AS start_month, max(ym) AS end_month, count(*) AS n_months, min(t) AS low_transits
  FROM g WHERE NOT normal GROUP BY waterway, run
), r AS (
  SELECT e.*, (SELECT min(ym) FROM u WHERE u.waterway = e.waterway AND ym BETWEEN start_month AND end_month AND t = low_transits) AS low_month,
    (SELECT min(ym) FROM u WHERE u.waterway = e.waterway AND ym > end_month AND recovered) AS recovery_month
  FROM e
)
SELECT *, CAST(datediff('month', CAST(end_month || '-01' AS DATE), CAST(recovery_month || '-01' AS DATE)) AS BIGINT) AS months_to_recover
FROM r
