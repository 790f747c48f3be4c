-- The 15 best-scored rows, focus flag and the mean score over all rows.
SELECT CAST(row_number() OVER (ORDER BY lpi_score DESC, _ord) AS BIGINT) AS position, _ord, country, iso3, lpi_score,
  CAST(CASE WHEN country = 'Morocco' THEN 1 ELSE 0 END AS BIGINT) AS is_focus,
  (SELECT avg(lpi_score) FROM country_scores) AS world_mean
FROM country_scores WHERE lpi_score IS NOT NULL
ORDER BY lpi_score DESC, _ord LIMIT 15
