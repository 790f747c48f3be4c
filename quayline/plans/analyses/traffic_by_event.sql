-- Mean, min, max and gaps of monthly transits per waterway and event flag.
SELECT waterway, event_flag, avg(total_transits) AS mean_transits, min(total_transits) AS min_transits, max(total_transits) AS max_transits,
  avg(total_transits) - min(total_transits) AS below, max(total_transits) - avg(total_transits) AS above
FROM waterway_transits WHERE event_flag IS NOT NULL GROUP BY waterway, event_flag
