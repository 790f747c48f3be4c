WITH m AS (SELECT median(lpi_score)::DOUBLE AS med FROM country_scores),
g AS (
  SELECT CASE WHEN lpi_score >= (SELECT med FROM m) THEN 'high' WHEN lpi_score < (SELECT med FROM m) THEN 'low' END AS grp, timeliness
  FROM country_scores
),
v AS (SELECT grp, timeliness::DOUBLE AS x FROM g WHERE grp IS NOT NULL AND timeliness IS NOT NULL),
rg AS (
  SELECT grp, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY grp
), rw AS (SELECT *, (hi - lo) / 10.0 AS w FROM rg),
pl AS (
  SELECT v.grp, (SELECT count(*) FROM range(1, 10) e(j) WHERE rw.lo + j * rw.w <= v.x) AS bin
  FROM v JOIN rw USING (grp)
), c AS (SELECT grp, bin, count(*) AS n FROM pl GROUP BY ALL)
SELECT rw.grp, CAST(b.i AS BIGINT) AS bin, rw.lo + b.i * rw.w AS bin_lo, rw.lo + (b.i + 1) * rw.w AS bin_hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM rw CROSS JOIN range(0, 10) b(i) LEFT JOIN c ON c.grp = rw.grp AND c.bin = b.i
