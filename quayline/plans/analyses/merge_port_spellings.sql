-- Cleaned listings with the first listing of the same port: names and countries compared composed, in lower case and with single spaces.
WITH c AS (
  SELECT _ord, port_name, country FROM port_index
  QUALIFY row_number() OVER (PARTITION BY port_name, country ORDER BY _ord) = 1
), k AS (
  SELECT *, trim(regexp_replace(lower(nfc_normalize(port_name)), '\s+', ' ', 'g')) AS n,
    trim(regexp_replace(lower(nfc_normalize(country)), '\s+', ' ', 'g')) AS c
  FROM c
)
SELECT _ord, port_name, country,
  CASE WHEN n IS NULL OR c IS NULL THEN _ord ELSE min(_ord) OVER p END AS kept_ord,
  CASE WHEN n IS NULL OR c IS NULL THEN 1 ELSE count(*) OVER p END AS n_listings
FROM k WINDOW p AS (PARTITION BY n, c)
