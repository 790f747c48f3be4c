-- Parsed depth of every listing.
SELECT _ord, max_depth AS raw, CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS depth, CASE WHEN regexp_full_match(regexp_replace(max_depth, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(max_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL AS parsed FROM port_index
