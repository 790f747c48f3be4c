-- Port counts per harbor size code in fixed order.
SELECT CAST(d.position AS BIGINT) AS position, d.harbor_size, d.label,
  CAST((SELECT count(*) FROM port_index p WHERE p.harbor_size = d.harbor_size) AS BIGINT) AS n_ports
FROM (VALUES (1, 'VL', 'Very Large'), (2, 'L', 'Large'), (3, 'M', 'Medium'), (4, 'S', 'Small')) d(position, harbor_size, label)
