WITH d AS (SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS TIMESTAMP) END AS date) FROM waterway_transits), k AS (SELECT * FROM d WHERE date IS NOT NULL),
pk AS (SELECT waterway, max(total_transits) AS peak FROM k GROUP BY waterway)
-- Dated months with the waterway peak and event markers at 0.9 of it.
SELECT k._ord, k.waterway, k.date, k.total_transits, pk.peak,
  CASE WHEN k.date = DATE '2021-03-01' THEN 'Ever Given' WHEN k.date = DATE '2023-12-01' THEN 'Houthi' END AS marker,
  CASE WHEN k.date IN (DATE '2021-03-01', DATE '2023-12-01') THEN 0.9 * pk.peak END AS marker_height
FROM k JOIN pk USING (waterway)
