-- Row count, score range and mean, and Morocco's first score and rank.
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(lpi_score) AS mean_score, min(lpi_score) AS min_score, max(lpi_score) AS max_score,
  (SELECT lpi_score FROM country_scores WHERE iso3 = 'MAR' ORDER BY _ord LIMIT 1) AS focus_score,
  (SELECT rank FROM country_scores WHERE iso3 = 'MAR' ORDER BY _ord LIMIT 1) AS focus_rank
FROM country_scores
