-- Change of traffic in every run of crisis months, and the other waterway that gained most.
WITH d AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END AS date)
  FROM waterway_transits
), k AS (SELECT * FROM d WHERE date IS NOT NULL),
fl AS (SELECT waterway, bool_or(coalesce(abs(northbound + southbound - total_transits) > 5, false)) AS fix FROM k GROUP BY waterway),
u AS (
  SELECT waterway, date_trunc('month', date) AS m, coalesce(event_flag = 'Normal', false) AS normal,
    CASE WHEN fix THEN northbound + southbound ELSE total_transits END AS t
  FROM k JOIN fl USING (waterway)
  QUALIFY row_number() OVER (PARTITION BY waterway, date_trunc('month', date) ORDER BY _ord) = 1
),
g AS (SELECT *, count(*) FILTER (WHERE normal) OVER (PARTITION BY waterway ORDER BY m) AS run FROM u),
e AS (SELECT waterway, min(m) AS a, max(m) AS b FROM g WHERE NOT normal GROUP BY waterway, run),
c AS (
  SELECT e.waterway, a, b, u.waterway AS other,
    avg(t) FILTER (WHERE m BETWEEN a AND b) - avg(t) FILTER (WHERE m < a AND m >= a - INTERVAL 12 MONTH) AS change
  FROM e CROSS JOIN u GROUP BY ALL
), best AS (
  SELECT waterway, a, other AS gain_waterway, change AS gain FROM c WHERE other <> waterway AND change > 0
  QUALIFY row_number() OVER (PARTITION BY waterway, a ORDER BY change DESC, other) = 1
)
SELECT waterway, strftime(a, '%Y-%m') AS start_month, strftime(b, '%Y-%m') AS end_month, change AS own_change, gain_waterway, gain
FROM c LEFT JOIN best USING (waterway, a) WHERE other = waterway
