-- Mean parsed depth of the 8 countries with the most port rows.
WITH c AS (
  SELECT country, CAST(count(*) AS BIGINT) AS n_ports, min(_ord) AS first_ord, avg(CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS mean_depth
  FROM port_index WHERE country IS NOT NULL GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY n_ports DESC, first_ord) AS BIGINT) AS position, country, n_ports, mean_depth
FROM c ORDER BY n_ports DESC, first_ord LIMIT 8
