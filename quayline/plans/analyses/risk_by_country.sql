-- Route counts per country code and observed risk level, zero-filled.
WITH k AS (SELECT country_iso, risk_level FROM route_legs WHERE country_iso IS NOT NULL AND risk_level IS NOT NULL),
c AS (SELECT country_iso, risk_level, count(*) AS n FROM k GROUP BY ALL),
codes AS (SELECT DISTINCT country_iso FROM k), lv AS (SELECT DISTINCT risk_level FROM k)
SELECT codes.country_iso, lv.risk_level, CAST(coalesce(c.n, 0) AS BIGINT) AS n_routes
FROM codes CROSS JOIN lv LEFT JOIN c ON c.country_iso = codes.country_iso AND c.risk_level = lv.risk_level
