-- Listings with |latitude| > 90 or |longitude| > 180.
SELECT _ord, port_name, country, latitude, longitude FROM port_index WHERE abs(latitude) > 90 OR abs(longitude) > 180
