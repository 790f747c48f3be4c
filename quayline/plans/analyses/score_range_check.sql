-- Values below 1, above 5 and missing per score column.
SELECT 'lpi_score' AS column_name, count(*) FILTER (WHERE lpi_score < 1) AS n_below, count(*) FILTER (WHERE lpi_score > 5) AS n_above, count(*) FILTER (WHERE lpi_score < 1 OR lpi_score > 5) AS n_out_of_range, count(*) FILTER (WHERE lpi_score IS NULL) AS n_null FROM country_scores
UNION ALL
SELECT 'customs' AS column_name, count(*) FILTER (WHERE customs < 1) AS n_below, count(*) FILTER (WHERE customs > 5) AS n_above, count(*) FILTER (WHERE customs < 1 OR customs > 5) AS n_out_of_range, count(*) FILTER (WHERE customs IS NULL) AS n_null FROM country_scores
UNION ALL
SELECT 'infrastructure' AS column_name, count(*) FILTER (WHERE infrastructure < 1) AS n_below, count(*) FILTER (WHERE infrastructure > 5) AS n_above, count(*) FILTER (WHERE infrastructure < 1 OR infrastructure > 5) AS n_out_of_range, count(*) FILTER (WHERE infrastructure IS NULL) AS n_null FROM country_scores
UNION ALL
SELECT 'logistics_quality' AS column_name, count(*) FILTER (WHERE logistics_quality < 1) AS n_below, count(*) FILTER (WHERE logistics_quality > 5) AS n_above, count(*) FILTER (WHERE logistics_quality < 1 OR logistics_quality > 5) AS n_out_of_range, count(*) FILTER (WHERE logistics_quality IS NULL) AS n_null FROM country_scores
UNION ALL
SELECT 'tracking_tracing' AS column_name, count(*) FILTER (WHERE tracking_tracing < 1) AS n_below, count(*) FILTER (WHERE tracking_tracing > 5) AS n_above, count(*) FILTER (WHERE tracking_tracing < 1 OR tracking_tracing > 5) AS n_out_of_range, count(*) FILTER (WHERE tracking_tracing IS NULL) AS n_null FROM country_scores
UNION ALL
SELECT 'timeliness' AS column_name, count(*) FILTER (WHERE timeliness < 1) AS n_below, count(*) FILTER (WHERE timeliness > 5) AS n_above, count(*) FILTER (WHERE timeliness < 1 OR timeliness > 5) AS n_out_of_range, count(*) FILTER (WHERE timeliness IS NULL) AS n_null FROM country_scores
UNION ALL
SELECT 'international_shipments' AS column_name, count(*) FILTER (WHERE international_shipments < 1) AS n_below, count(*) FILTER (WHERE international_shipments > 5) AS n_above, count(*) FILTER (WHERE international_shipments < 1 OR international_shipments > 5) AS n_out_of_range, count(*) FILTER (WHERE international_shipments IS NULL) AS n_null FROM country_scores
