-- Rows, columns, missing cells and repeated rows of each raw table.
SELECT 'country_scores' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(10 AS BIGINT) AS n_columns, CAST(coalesce(sum(CAST(rank IS NULL AS BIGINT) + CAST(country IS NULL AS BIGINT) + CAST(iso3 IS NULL AS BIGINT) + CAST(lpi_score IS NULL AS BIGINT) + CAST(customs IS NULL AS BIGINT) + CAST(infrastructure IS NULL AS BIGINT) + CAST(logistics_quality IS NULL AS BIGINT) + CAST(tracking_tracing IS NULL AS BIGINT) + CAST(timeliness IS NULL AS BIGINT) + CAST(international_shipments IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT rank, country, iso3, lpi_score, customs, infrastructure, logistics_quality, tracking_tracing, timeliness, international_shipments FROM country_scores)) AS BIGINT) AS duplicate_rows FROM country_scores
UNION ALL
SELECT 'port_index' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(12 AS BIGINT) AS n_columns, CAST(coalesce(sum(CAST(port_name IS NULL AS BIGINT) + CAST(country IS NULL AS BIGINT) + CAST(iso3 IS NULL AS BIGINT) + CAST(harbor_size IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(max_depth IS NULL AS BIGINT) + CAST(congestion_index IS NULL AS BIGINT) + CAST(annual_teu_millions IS NULL AS BIGINT) + CAST(anchorage IS NULL AS BIGINT) + CAST(drydock IS NULL AS BIGINT) + CAST(railway IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT port_name, country, iso3, harbor_size, latitude, longitude, max_depth, congestion_index, annual_teu_millions, anchorage, drydock, railway FROM port_index)) AS BIGINT) AS duplicate_rows FROM port_index
UNION ALL
SELECT 'trade_flows' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(7 AS BIGINT) AS n_columns, CAST(coalesce(sum(CAST(year IS NULL AS BIGINT) + CAST(reporter IS NULL AS BIGINT) + CAST(reporter_iso IS NULL AS BIGINT) + CAST(partner IS NULL AS BIGINT) + CAST(partner_iso IS NULL AS BIGINT) + CAST(flow IS NULL AS BIGINT) + CAST(trade_value_usd IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT year, reporter, reporter_iso, partner, partner_iso, flow, trade_value_usd FROM trade_flows)) AS BIGINT) AS duplicate_rows FROM trade_flows
UNION ALL
SELECT 'waterway_transits' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(6 AS BIGINT) AS n_columns, CAST(coalesce(sum(CAST(waterway IS NULL AS BIGINT) + CAST(date IS NULL AS BIGINT) + CAST(northbound IS NULL AS BIGINT) + CAST(southbound IS NULL AS BIGINT) + CAST(total_transits IS NULL AS BIGINT) + CAST(event_flag IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT waterway, date, northbound, southbound, total_transits, event_flag FROM waterway_transits)) AS BIGINT) AS duplicate_rows FROM waterway_transits
UNION ALL
SELECT 'route_legs' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(6 AS BIGINT) AS n_columns, CAST(coalesce(sum(CAST(start_port IS NULL AS BIGINT) + CAST(destination_city IS NULL AS BIGINT) + CAST(country_iso IS NULL AS BIGINT) + CAST(distance_km IS NULL AS BIGINT) + CAST(duration_minutes IS NULL AS BIGINT) + CAST(risk_level IS NULL AS BIGINT)), 0) AS BIGINT) AS missing_cells, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT start_port, destination_city, country_iso, distance_km, duration_minutes, risk_level FROM route_legs)) AS BIGINT) AS duplicate_rows FROM route_legs
