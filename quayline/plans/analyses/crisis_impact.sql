-- Normal and crisis means per waterway and the percentage fall.
WITH m AS (
  SELECT waterway, avg(total_transits) FILTER (WHERE event_flag = 'Normal') AS normal_mean,
    avg(total_transits) FILTER (WHERE event_flag IS NULL OR event_flag <> 'Normal') AS crisis_mean
  FROM waterway_transits GROUP BY waterway
)
SELECT waterway, normal_mean, crisis_mean, CASE WHEN normal_mean <> 0 THEN (normal_mean - crisis_mean) / normal_mean * 100 END AS impact_pct FROM m
