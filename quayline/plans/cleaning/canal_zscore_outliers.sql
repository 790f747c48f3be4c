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
s AS (SELECT waterway, count(total_transits) AS n, avg(total_transits) AS mean, stddev_pop(total_transits) AS std_pop FROM rp GROUP BY waterway)
-- Moments of the repaired totals per waterway and the count of |z| > 3.
SELECT s.waterway, s.n, s.mean, s.std_pop,
  CAST((SELECT count(*) FROM rp WHERE rp.waterway = s.waterway AND s.std_pop > 0 AND abs(rp.total_transits - s.mean) / s.std_pop > 3) AS BIGINT) AS n_outliers
FROM s
