-- Morocco's score beside the mean of all rows.
SELECT 'MAR' AS iso3,
  (SELECT lpi_score FROM country_scores WHERE iso3 = 'MAR' ORDER BY _ord LIMIT 1) AS country_score,
  (SELECT avg(lpi_score) FROM country_scores) AS world_mean
