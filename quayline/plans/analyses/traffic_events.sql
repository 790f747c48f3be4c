WITH d AS (SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS TIMESTAMP) END AS date) FROM waterway_transits), k AS (SELECT * FROM d WHERE date IS NOT NULL),
ev AS (SELECT * FROM (VALUES (DATE '2020-04-01', 'COVID-19'), (DATE '2021-03-01', 'Ever Given'), (DATE '2023-12-01', 'Crise Houthi')) t(event_date, event)),
w AS (SELECT DISTINCT waterway FROM k)
-- Total of the first row on or after each event date, per waterway.
SELECT w.waterway, ev.event_date, ev.event,
  (SELECT arg_min_null(total_transits, _ord) FROM k WHERE k.waterway = w.waterway AND k.date >= ev.event_date) AS total_transits
FROM w CROSS JOIN ev
