-- Route points with a risk level.
SELECT _ord, risk_level, distance_km, duration_minutes FROM route_legs WHERE risk_level IS NOT NULL
