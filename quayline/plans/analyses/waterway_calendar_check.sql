-- Months between each waterway's first and last valid month with no report or several.
WITH d AS (SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS TIMESTAMP) END AS date) FROM waterway_transits),
k AS (SELECT waterway, CAST(date_trunc('month', date) AS DATE) AS m FROM d WHERE date IS NOT NULL),
c AS (SELECT waterway, m, count(*) AS n FROM k GROUP BY ALL),
s AS (SELECT waterway, min(m) AS lo, max(m) AS hi FROM k GROUP BY waterway),
cal AS (SELECT waterway, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM s)
SELECT cal.waterway, strftime(cal.m, '%Y-%m') AS year_month, CAST(coalesce(c.n, 0) AS BIGINT) AS n_reports,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' ELSE 'repeated' END AS status
FROM cal LEFT JOIN c ON c.waterway = cal.waterway AND c.m = cal.m
WHERE coalesce(c.n, 0) <> 1
