-- Crisis months of each waterway with the shortfall against its Normal mean of cleaned totals.
WITH cc AS (
WITH d AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS TIMESTAMP) END AS date) FROM waterway_transits
), k AS (SELECT * FROM d WHERE date IS NOT NULL),
fl AS (
  SELECT waterway, bool_or(coalesce(abs(northbound + southbound - total_transits) > 5, false)) AS fix
  FROM k GROUP BY waterway
), rp AS (
  SELECT k._ord, k.waterway, k.date, k.northbound, k.southbound,
    CASE WHEN fl.fix THEN k.northbound + k.southbound ELSE k.total_transits END AS total_transits, k.event_flag
  FROM k JOIN fl USING (waterway)
),
nm AS (SELECT waterway, avg(total_transits) FILTER (WHERE event_flag = 'Normal') AS m FROM rp GROUP BY waterway),
f AS (
  SELECT rp.*, nm.m,
    last_value(total_transits IGNORE NULLS) OVER (PARTITION BY rp.waterway ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled,
    avg(total_transits) OVER (PARTITION BY rp.waterway ORDER BY _ord ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3,
    avg(total_transits) OVER (PARTITION BY rp.waterway ORDER BY _ord ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS r12
  FROM rp JOIN nm USING (waterway)
), g AS (
  SELECT f.*, lag(filled) OVER (PARTITION BY waterway ORDER BY _ord) AS prev FROM f
)
SELECT _ord, waterway, date, northbound, southbound, total_transits, event_flag,
  CAST(quarter(date) AS BIGINT) AS quarter, 'Q' || quarter(date) AS quarter_label, strftime(date, '%Y-%m') AS year_month,
  (round_even((CASE WHEN prev <> 0 THEN filled / prev END - 1.0) * 10000.0, 0) / 10000.0) AS mom_change_pct,
  (round_even((r3) * 10.0, 0) / 10.0) AS rolling_3m, (round_even((r12) * 10.0, 0) / 10.0) AS rolling_12m,
  CAST(CASE WHEN event_flag = 'Normal' THEN 0 ELSE 1 END AS BIGINT) AS is_crisis,
  (round_even((CASE WHEN m <> 0 THEN total_transits / m END) * 1000.0, 0) / 1000.0) AS transit_vs_normal
FROM g
), nm AS (
  SELECT waterway, avg(total_transits) FILTER (WHERE event_flag = 'Normal') AS normal_mean FROM cc GROUP BY waterway
)
SELECT cc._ord, cc.waterway, cc.year_month, cc.event_flag, cc.total_transits, nm.normal_mean,
  nm.normal_mean - cc.total_transits AS shortfall,
  CASE WHEN nm.normal_mean <> 0 THEN (nm.normal_mean - cc.total_transits) / nm.normal_mean END * 100.0 AS shortfall_pct
FROM cc JOIN nm ON cc.waterway = nm.waterway
WHERE cc.is_crisis = 1
