-- Pearson r for every ordered pair of the five dimensions.
SELECT 'customs' AS col_a, 'customs' AS col_b, CASE WHEN count(customs) >= 2 AND var_pop(customs) > 0 THEN 1.0 END AS r FROM country_scores
UNION ALL
SELECT 'customs' AS col_a, 'infrastructure' AS col_b, CASE WHEN regr_count(infrastructure, customs) >= 2 AND regr_sxx(infrastructure, customs) > 0 AND regr_syy(infrastructure, customs) > 0 THEN regr_sxy(infrastructure, customs) / sqrt(regr_sxx(infrastructure, customs) * regr_syy(infrastructure, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'customs' AS col_a, 'logistics_quality' AS col_b, CASE WHEN regr_count(logistics_quality, customs) >= 2 AND regr_sxx(logistics_quality, customs) > 0 AND regr_syy(logistics_quality, customs) > 0 THEN regr_sxy(logistics_quality, customs) / sqrt(regr_sxx(logistics_quality, customs) * regr_syy(logistics_quality, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'customs' AS col_a, 'tracking_tracing' AS col_b, CASE WHEN regr_count(tracking_tracing, customs) >= 2 AND regr_sxx(tracking_tracing, customs) > 0 AND regr_syy(tracking_tracing, customs) > 0 THEN regr_sxy(tracking_tracing, customs) / sqrt(regr_sxx(tracking_tracing, customs) * regr_syy(tracking_tracing, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'customs' AS col_a, 'timeliness' AS col_b, CASE WHEN regr_count(timeliness, customs) >= 2 AND regr_sxx(timeliness, customs) > 0 AND regr_syy(timeliness, customs) > 0 THEN regr_sxy(timeliness, customs) / sqrt(regr_sxx(timeliness, customs) * regr_syy(timeliness, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'infrastructure' AS col_a, 'customs' AS col_b, CASE WHEN regr_count(infrastructure, customs) >= 2 AND regr_sxx(infrastructure, customs) > 0 AND regr_syy(infrastructure, customs) > 0 THEN regr_sxy(infrastructure, customs) / sqrt(regr_sxx(infrastructure, customs) * regr_syy(infrastructure, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'infrastructure' AS col_a, 'infrastructure' AS col_b, CASE WHEN count(infrastructure) >= 2 AND var_pop(infrastructure) > 0 THEN 1.0 END AS r FROM country_scores
UNION ALL
SELECT 'infrastructure' AS col_a, 'logistics_quality' AS col_b, CASE WHEN regr_count(logistics_quality, infrastructure) >= 2 AND regr_sxx(logistics_quality, infrastructure) > 0 AND regr_syy(logistics_quality, infrastructure) > 0 THEN regr_sxy(logistics_quality, infrastructure) / sqrt(regr_sxx(logistics_quality, infrastructure) * regr_syy(logistics_quality, infrastructure)) END AS r FROM country_scores
UNION ALL
SELECT 'infrastructure' AS col_a, 'tracking_tracing' AS col_b, CASE WHEN regr_count(tracking_tracing, infrastructure) >= 2 AND regr_sxx(tracking_tracing, infrastructure) > 0 AND regr_syy(tracking_tracing, infrastructure) > 0 THEN regr_sxy(tracking_tracing, infrastructure) / sqrt(regr_sxx(tracking_tracing, infrastructure) * regr_syy(tracking_tracing, infrastructure)) END AS r FROM country_scores
UNION ALL
SELECT 'infrastructure' AS col_a, 'timeliness' AS col_b, CASE WHEN regr_count(timeliness, infrastructure) >= 2 AND regr_sxx(timeliness, infrastructure) > 0 AND regr_syy(timeliness, infrastructure) > 0 THEN regr_sxy(timeliness, infrastructure) / sqrt(regr_sxx(timeliness, infrastructure) * regr_syy(timeliness, infrastructure)) END AS r FROM country_scores
UNION ALL
SELECT 'logistics_quality' AS col_a, 'customs' AS col_b, CASE WHEN regr_count(logistics_quality, customs) >= 2 AND regr_sxx(logistics_quality, customs) > 0 AND regr_syy(logistics_quality, customs) > 0 THEN regr_sxy(logistics_quality, customs) / sqrt(regr_sxx(logistics_quality, customs) * regr_syy(logistics_quality, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'logistics_quality' AS col_a, 'infrastructure' AS col_b, CASE WHEN regr_count(logistics_quality, infrastructure) >= 2 AND regr_sxx(logistics_quality, infrastructure) > 0 AND regr_syy(logistics_quality, infrastructure) > 0 THEN regr_sxy(logistics_quality, infrastructure) / sqrt(regr_sxx(logistics_quality, infrastructure) * regr_syy(logistics_quality, infrastructure)) END AS r FROM country_scores
UNION ALL
SELECT 'logistics_quality' AS col_a, 'logistics_quality' AS col_b, CASE WHEN count(logistics_quality) >= 2 AND var_pop(logistics_quality) > 0 THEN 1.0 END AS r FROM country_scores
UNION ALL
SELECT 'logistics_quality' AS col_a, 'tracking_tracing' AS col_b, CASE WHEN regr_count(tracking_tracing, logistics_quality) >= 2 AND regr_sxx(tracking_tracing, logistics_quality) > 0 AND regr_syy(tracking_tracing, logistics_quality) > 0 THEN regr_sxy(tracking_tracing, logistics_quality) / sqrt(regr_sxx(tracking_tracing, logistics_quality) * regr_syy(tracking_tracing, logistics_quality)) END AS r FROM country_scores
UNION ALL
SELECT 'logistics_quality' AS col_a, 'timeliness' AS col_b, CASE WHEN regr_count(timeliness, logistics_quality) >= 2 AND regr_sxx(timeliness, logistics_quality) > 0 AND regr_syy(timeliness, logistics_quality) > 0 THEN regr_sxy(timeliness, logistics_quality) / sqrt(regr_sxx(timeliness, logistics_quality) * regr_syy(timeliness, logistics_quality)) END AS r FROM country_scores
UNION ALL
SELECT 'tracking_tracing' AS col_a, 'customs' AS col_b, CASE WHEN regr_count(tracking_tracing, customs) >= 2 AND regr_sxx(tracking_tracing, customs) > 0 AND regr_syy(tracking_tracing, customs) > 0 THEN regr_sxy(tracking_tracing, customs) / sqrt(regr_sxx(tracking_tracing, customs) * regr_syy(tracking_tracing, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'tracking_tracing' AS col_a, 'infrastructure' AS col_b, CASE WHEN regr_count(tracking_tracing, infrastructure) >= 2 AND regr_sxx(tracking_tracing, infrastructure) > 0 AND regr_syy(tracking_tracing, infrastructure) > 0 THEN regr_sxy(tracking_tracing, infrastructure) / sqrt(regr_sxx(tracking_tracing, infrastructure) * regr_syy(tracking_tracing, infrastructure)) END AS r FROM country_scores
UNION ALL
SELECT 'tracking_tracing' AS col_a, 'logistics_quality' AS col_b, CASE WHEN regr_count(tracking_tracing, logistics_quality) >= 2 AND regr_sxx(tracking_tracing, logistics_quality) > 0 AND regr_syy(tracking_tracing, logistics_quality) > 0 THEN regr_sxy(tracking_tracing, logistics_quality) / sqrt(regr_sxx(tracking_tracing, logistics_quality) * regr_syy(tracking_tracing, logistics_quality)) END AS r FROM country_scores
UNION ALL
SELECT 'tracking_tracing' AS col_a, 'tracking_tracing' AS col_b, CASE WHEN count(tracking_tracing) >= 2 AND var_pop(tracking_tracing) > 0 THEN 1.0 END AS r FROM country_scores
UNION ALL
SELECT 'tracking_tracing' AS col_a, 'timeliness' AS col_b, CASE WHEN regr_count(timeliness, tracking_tracing) >= 2 AND regr_sxx(timeliness, tracking_tracing) > 0 AND regr_syy(timeliness, tracking_tracing) > 0 THEN regr_sxy(timeliness, tracking_tracing) / sqrt(regr_sxx(timeliness, tracking_tracing) * regr_syy(timeliness, tracking_tracing)) END AS r FROM country_scores
UNION ALL
SELECT 'timeliness' AS col_a, 'customs' AS col_b, CASE WHEN regr_count(timeliness, customs) >= 2 AND regr_sxx(timeliness, customs) > 0 AND regr_syy(timeliness, customs) > 0 THEN regr_sxy(timeliness, customs) / sqrt(regr_sxx(timeliness, customs) * regr_syy(timeliness, customs)) END AS r FROM country_scores
UNION ALL
SELECT 'timeliness' AS col_a, 'infrastructure' AS col_b, CASE WHEN regr_count(timeliness, infrastructure) >= 2 AND regr_sxx(timeliness, infrastructure) > 0 AND regr_syy(timeliness, infrastructure) > 0 THEN regr_sxy(timeliness, infrastructure) / sqrt(regr_sxx(timeliness, infrastructure) * regr_syy(timeliness, infrastructure)) END AS r FROM country_scores
UNION ALL
SELECT 'timeliness' AS col_a, 'logistics_quality' AS col_b, CASE WHEN regr_count(timeliness, logistics_quality) >= 2 AND regr_sxx(timeliness, logistics_quality) > 0 AND regr_syy(timeliness, logistics_quality) > 0 THEN regr_sxy(timeliness, logistics_quality) / sqrt(regr_sxx(timeliness, logistics_quality) * regr_syy(timeliness, logistics_quality)) END AS r FROM country_scores
UNION ALL
SELECT 'timeliness' AS col_a, 'tracking_tracing' AS col_b, CASE WHEN regr_count(timeliness, tracking_tracing) >= 2 AND regr_sxx(timeliness, tracking_tracing) > 0 AND regr_syy(timeliness, tracking_tracing) > 0 THEN regr_sxy(timeliness, tracking_tracing) / sqrt(regr_sxx(timeliness, tracking_tracing) * regr_syy(timeliness, tracking_tracing)) END AS r FROM country_scores
UNION ALL
SELECT 'timeliness' AS col_a, 'timeliness' AS col_b, CASE WHEN count(timeliness) >= 2 AND var_pop(timeliness) > 0 THEN 1.0 END AS r FROM country_scores
