-- Cleaned country scores: clamped scores, category, resilience, above-average flag, first row per (country, iso3).
WITH c AS (
  SELECT _ord, rank, country, iso3, CASE WHEN lpi_score < 1 THEN 1.0 WHEN lpi_score > 5 THEN 5.0 ELSE lpi_score END AS lpi_score, CASE WHEN customs < 1 THEN 1.0 WHEN customs > 5 THEN 5.0 ELSE customs END AS customs, CASE WHEN infrastructure < 1 THEN 1.0 WHEN infrastructure > 5 THEN 5.0 ELSE infrastructure END AS infrastructure, CASE WHEN logistics_quality < 1 THEN 1.0 WHEN logistics_quality > 5 THEN 5.0 ELSE logistics_quality END AS logistics_quality, CASE WHEN tracking_tracing < 1 THEN 1.0 WHEN tracking_tracing > 5 THEN 5.0 ELSE tracking_tracing END AS tracking_tracing, CASE WHEN timeliness < 1 THEN 1.0 WHEN timeliness > 5 THEN 5.0 ELSE timeliness END AS timeliness, CASE WHEN international_shipments < 1 THEN 1.0 WHEN international_shipments > 5 THEN 5.0 ELSE international_shipments END AS international_shipments
  FROM country_scores
), mu AS (SELECT avg(lpi_score) AS m FROM c)
SELECT _ord, rank, country, iso3, lpi_score, customs, infrastructure, logistics_quality, tracking_tracing, timeliness, international_shipments,
  CASE WHEN lpi_score > 0 AND lpi_score <= 2.5 THEN 'Très faible'
       WHEN lpi_score > 2.5 AND lpi_score <= 3.0 THEN 'Faible'
       WHEN lpi_score > 3.0 AND lpi_score <= 3.5 THEN 'Moyen'
       WHEN lpi_score > 3.5 AND lpi_score <= 4.0 THEN 'Bon'
       WHEN lpi_score > 4.0 AND lpi_score <= 5.1 THEN 'Excellent' END AS lpi_category,
  (round_even((infrastructure * 0.30::DOUBLE + logistics_quality * 0.25::DOUBLE + timeliness * 0.25::DOUBLE + customs * 0.20::DOUBLE) * 1000.0, 0) / 1000.0) AS resilience_score,
  CAST(CASE WHEN lpi_score >= (SELECT m FROM mu) THEN 1 ELSE 0 END AS BIGINT) AS above_world_avg
FROM c
QUALIFY row_number() OVER (PARTITION BY country, iso3 ORDER BY _ord) = 1
